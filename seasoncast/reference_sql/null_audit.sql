-- Missing values (NULL, or NaN in doubles) per column of pitches.
SELECT * FROM (
SELECT 'game_pk' AS "column", count_if(("game_pk" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'at_bat_number' AS "column", count_if(("at_bat_number" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'pitch_number' AS "column", count_if(("pitch_number" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'game_date' AS "column", count_if(("game_date" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'game_year' AS "column", count_if(("game_year" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'pitcher' AS "column", count_if(("pitcher" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'batter' AS "column", count_if(("batter" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'player_name' AS "column", count_if(("player_name" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'pitch_type' AS "column", count_if(("pitch_type" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'release_speed' AS "column", count_if(("release_speed" IS NULL OR isnan("release_speed"))) AS missing FROM pitches
UNION ALL SELECT 'release_pos_x' AS "column", count_if(("release_pos_x" IS NULL OR isnan("release_pos_x"))) AS missing FROM pitches
UNION ALL SELECT 'release_pos_z' AS "column", count_if(("release_pos_z" IS NULL OR isnan("release_pos_z"))) AS missing FROM pitches
UNION ALL SELECT 'release_spin_rate' AS "column", count_if(("release_spin_rate" IS NULL OR isnan("release_spin_rate"))) AS missing FROM pitches
UNION ALL SELECT 'spin_rate_deprecated' AS "column", count_if(("spin_rate_deprecated" IS NULL OR isnan("spin_rate_deprecated"))) AS missing FROM pitches
UNION ALL SELECT 'events' AS "column", count_if(("events" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'description' AS "column", count_if(("description" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'des' AS "column", count_if(("des" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'stand' AS "column", count_if(("stand" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'p_throws' AS "column", count_if(("p_throws" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'bb_type' AS "column", count_if(("bb_type" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'on_1b' AS "column", count_if(("on_1b" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'on_2b' AS "column", count_if(("on_2b" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'on_3b' AS "column", count_if(("on_3b" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'balls' AS "column", count_if(("balls" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'strikes' AS "column", count_if(("strikes" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'outs_when_up' AS "column", count_if(("outs_when_up" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'inning' AS "column", count_if(("inning" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'zone' AS "column", count_if(("zone" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'home_team' AS "column", count_if(("home_team" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'away_team' AS "column", count_if(("away_team" IS NULL)) AS missing FROM pitches
UNION ALL SELECT 'launch_speed' AS "column", count_if(("launch_speed" IS NULL OR isnan("launch_speed"))) AS missing FROM pitches
UNION ALL SELECT 'launch_angle' AS "column", count_if(("launch_angle" IS NULL OR isnan("launch_angle"))) AS missing FROM pitches
UNION ALL SELECT 'loaded_at' AS "column", count_if(("loaded_at" IS NULL)) AS missing FROM pitches
) WHERE missing > 0
