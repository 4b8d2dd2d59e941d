-- Minimum and maximum of each numeric column of pitches over present values.
SELECT 'game_pk' AS "column", CAST(min("game_pk") AS DOUBLE) AS min, CAST(max("game_pk") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'at_bat_number' AS "column", CAST(min("at_bat_number") AS DOUBLE) AS min, CAST(max("at_bat_number") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'pitch_number' AS "column", CAST(min("pitch_number") AS DOUBLE) AS min, CAST(max("pitch_number") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'game_year' AS "column", CAST(min("game_year") AS DOUBLE) AS min, CAST(max("game_year") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'pitcher' AS "column", CAST(min("pitcher") AS DOUBLE) AS min, CAST(max("pitcher") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'batter' AS "column", CAST(min("batter") AS DOUBLE) AS min, CAST(max("batter") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'release_speed' AS "column", CAST(min(CASE WHEN isnan("release_speed") THEN NULL ELSE "release_speed" END) AS DOUBLE) AS min, CAST(max(CASE WHEN isnan("release_speed") THEN NULL ELSE "release_speed" END) AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'release_pos_x' AS "column", CAST(min(CASE WHEN isnan("release_pos_x") THEN NULL ELSE "release_pos_x" END) AS DOUBLE) AS min, CAST(max(CASE WHEN isnan("release_pos_x") THEN NULL ELSE "release_pos_x" END) AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'release_pos_z' AS "column", CAST(min(CASE WHEN isnan("release_pos_z") THEN NULL ELSE "release_pos_z" END) AS DOUBLE) AS min, CAST(max(CASE WHEN isnan("release_pos_z") THEN NULL ELSE "release_pos_z" END) AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'release_spin_rate' AS "column", CAST(min(CASE WHEN isnan("release_spin_rate") THEN NULL ELSE "release_spin_rate" END) AS DOUBLE) AS min, CAST(max(CASE WHEN isnan("release_spin_rate") THEN NULL ELSE "release_spin_rate" END) AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'spin_rate_deprecated' AS "column", CAST(min(CASE WHEN isnan("spin_rate_deprecated") THEN NULL ELSE "spin_rate_deprecated" END) AS DOUBLE) AS min, CAST(max(CASE WHEN isnan("spin_rate_deprecated") THEN NULL ELSE "spin_rate_deprecated" END) AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'on_1b' AS "column", CAST(min("on_1b") AS DOUBLE) AS min, CAST(max("on_1b") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'on_2b' AS "column", CAST(min("on_2b") AS DOUBLE) AS min, CAST(max("on_2b") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'on_3b' AS "column", CAST(min("on_3b") AS DOUBLE) AS min, CAST(max("on_3b") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'balls' AS "column", CAST(min("balls") AS DOUBLE) AS min, CAST(max("balls") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'strikes' AS "column", CAST(min("strikes") AS DOUBLE) AS min, CAST(max("strikes") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'outs_when_up' AS "column", CAST(min("outs_when_up") AS DOUBLE) AS min, CAST(max("outs_when_up") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'inning' AS "column", CAST(min("inning") AS DOUBLE) AS min, CAST(max("inning") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'zone' AS "column", CAST(min("zone") AS DOUBLE) AS min, CAST(max("zone") AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'launch_speed' AS "column", CAST(min(CASE WHEN isnan("launch_speed") THEN NULL ELSE "launch_speed" END) AS DOUBLE) AS min, CAST(max(CASE WHEN isnan("launch_speed") THEN NULL ELSE "launch_speed" END) AS DOUBLE) AS max FROM pitches
UNION ALL SELECT 'launch_angle' AS "column", CAST(min(CASE WHEN isnan("launch_angle") THEN NULL ELSE "launch_angle" END) AS DOUBLE) AS min, CAST(max(CASE WHEN isnan("launch_angle") THEN NULL ELSE "launch_angle" END) AS DOUBLE) AS max FROM pitches
