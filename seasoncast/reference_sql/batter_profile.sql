-- Batter profile of 2023: pitches of 1 April to 30 September, rows missing a value in a
-- column where missing values are rare dropped column by column in table order, then per
-- batter the listed code counts and release means with missing values as 0.
WITH t0 AS (SELECT * FROM pitches WHERE game_date >= TIMESTAMP '2023-04-01' AND game_date < TIMESTAMP '2023-10-01'),
n AS (SELECT count(*) AS n FROM t0),
t1 AS (SELECT * FROM t0 WHERE NOT ("game_pk" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("game_pk" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("at_bat_number" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("at_bat_number" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("pitch_number" IS NULL) OR NOT ((SELECT count(*) FROM t2 WHERE ("pitch_number" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("game_date" IS NULL) OR NOT ((SELECT count(*) FROM t3 WHERE ("game_date" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("pitcher" IS NULL) OR NOT ((SELECT count(*) FROM t4 WHERE ("pitcher" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("batter" IS NULL) OR NOT ((SELECT count(*) FROM t5 WHERE ("batter" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("pitch_type" IS NULL) OR NOT ((SELECT count(*) FROM t6 WHERE ("pitch_type" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t8 AS (SELECT * FROM t7 WHERE NOT ("release_speed" IS NULL OR isnan("release_speed")) OR NOT ((SELECT count(*) FROM t7 WHERE ("release_speed" IS NULL OR isnan("release_speed"))) / (SELECT n FROM n) <= 0.01)),
t9 AS (SELECT * FROM t8 WHERE NOT ("release_pos_x" IS NULL OR isnan("release_pos_x")) OR NOT ((SELECT count(*) FROM t8 WHERE ("release_pos_x" IS NULL OR isnan("release_pos_x"))) / (SELECT n FROM n) <= 0.01)),
t10 AS (SELECT * FROM t9 WHERE NOT ("release_pos_z" IS NULL OR isnan("release_pos_z")) OR NOT ((SELECT count(*) FROM t9 WHERE ("release_pos_z" IS NULL OR isnan("release_pos_z"))) / (SELECT n FROM n) <= 0.01)),
t11 AS (SELECT * FROM t10 WHERE NOT ("release_spin_rate" IS NULL OR isnan("release_spin_rate")) OR NOT ((SELECT count(*) FROM t10 WHERE ("release_spin_rate" IS NULL OR isnan("release_spin_rate"))) / (SELECT n FROM n) <= 0.01)),
t12 AS (SELECT * FROM t11 WHERE NOT ("events" IS NULL) OR NOT ((SELECT count(*) FROM t11 WHERE ("events" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t13 AS (SELECT * FROM t12 WHERE NOT ("description" IS NULL) OR NOT ((SELECT count(*) FROM t12 WHERE ("description" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t14 AS (SELECT * FROM t13 WHERE NOT ("stand" IS NULL) OR NOT ((SELECT count(*) FROM t13 WHERE ("stand" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t15 AS (SELECT * FROM t14 WHERE NOT ("p_throws" IS NULL) OR NOT ((SELECT count(*) FROM t14 WHERE ("p_throws" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t16 AS (SELECT * FROM t15 WHERE NOT ("bb_type" IS NULL) OR NOT ((SELECT count(*) FROM t15 WHERE ("bb_type" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t17 AS (SELECT * FROM t16 WHERE NOT ("on_1b" IS NULL) OR NOT ((SELECT count(*) FROM t16 WHERE ("on_1b" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t18 AS (SELECT * FROM t17 WHERE NOT ("on_2b" IS NULL) OR NOT ((SELECT count(*) FROM t17 WHERE ("on_2b" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t19 AS (SELECT * FROM t18 WHERE NOT ("on_3b" IS NULL) OR NOT ((SELECT count(*) FROM t18 WHERE ("on_3b" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t20 AS (SELECT * FROM t19 WHERE NOT ("balls" IS NULL) OR NOT ((SELECT count(*) FROM t19 WHERE ("balls" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t21 AS (SELECT * FROM t20 WHERE NOT ("strikes" IS NULL) OR NOT ((SELECT count(*) FROM t20 WHERE ("strikes" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t22 AS (SELECT * FROM t21 WHERE NOT ("outs_when_up" IS NULL) OR NOT ((SELECT count(*) FROM t21 WHERE ("outs_when_up" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t23 AS (SELECT * FROM t22 WHERE NOT ("inning" IS NULL) OR NOT ((SELECT count(*) FROM t22 WHERE ("inning" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t24 AS (SELECT * FROM t23 WHERE NOT ("zone" IS NULL) OR NOT ((SELECT count(*) FROM t23 WHERE ("zone" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t25 AS (SELECT * FROM t24 WHERE NOT ("launch_speed" IS NULL OR isnan("launch_speed")) OR NOT ((SELECT count(*) FROM t24 WHERE ("launch_speed" IS NULL OR isnan("launch_speed"))) / (SELECT n FROM n) <= 0.01)),
t26 AS (SELECT * FROM t25 WHERE NOT ("launch_angle" IS NULL OR isnan("launch_angle")) OR NOT ((SELECT count(*) FROM t25 WHERE ("launch_angle" IS NULL OR isnan("launch_angle"))) / (SELECT n FROM n) <= 0.01)),
t27 AS (SELECT * FROM t26 WHERE NOT ("loaded_at" IS NULL) OR NOT ((SELECT count(*) FROM t26 WHERE ("loaded_at" IS NULL)) / (SELECT n FROM n) <= 0.01))
SELECT batter AS player_id,
  CAST(count_if(pitch_type = 'CH') AS DOUBLE) AS pitch_type_CH,
  CAST(count_if(pitch_type = 'CS') AS DOUBLE) AS pitch_type_CS,
  CAST(count_if(pitch_type = 'CU') AS DOUBLE) AS pitch_type_CU,
  CAST(count_if(pitch_type = 'EP') AS DOUBLE) AS pitch_type_EP,
  CAST(count_if(pitch_type = 'FA') AS DOUBLE) AS pitch_type_FA,
  CAST(count_if(pitch_type = 'FC') AS DOUBLE) AS pitch_type_FC,
  CAST(count_if(pitch_type = 'FF') AS DOUBLE) AS pitch_type_FF,
  CAST(count_if(pitch_type = 'KC') AS DOUBLE) AS pitch_type_KC,
  CAST(count_if(pitch_type = 'KN') AS DOUBLE) AS pitch_type_KN,
  CAST(count_if(pitch_type = 'PO') AS DOUBLE) AS pitch_type_PO,
  CAST(count_if(pitch_type = 'SI') AS DOUBLE) AS pitch_type_SI,
  CAST(count_if(pitch_type = 'SL') AS DOUBLE) AS pitch_type_SL,
  CAST(count_if(pitch_type = 'SV') AS DOUBLE) AS pitch_type_SV,
  avg(CAST(CASE WHEN ("release_speed" IS NULL OR isnan("release_speed")) THEN 0 ELSE "release_speed" END AS FLOAT)) AS release_speed,
  avg(CAST(CASE WHEN ("release_pos_x" IS NULL OR isnan("release_pos_x")) THEN 0 ELSE "release_pos_x" END AS FLOAT)) AS release_pos_x,
  avg(CAST(CASE WHEN ("release_pos_z" IS NULL OR isnan("release_pos_z")) THEN 0 ELSE "release_pos_z" END AS FLOAT)) AS release_pos_z,
  CAST(count_if(events = 'catcher_interf') AS DOUBLE) AS events_catcher_interf,
  CAST(count_if(events = 'double') AS DOUBLE) AS events_double,
  CAST(count_if(events = 'double_play') AS DOUBLE) AS events_double_play,
  CAST(count_if(events = 'field_error') AS DOUBLE) AS events_field_error,
  CAST(count_if(events = 'field_out') AS DOUBLE) AS events_field_out,
  CAST(count_if(events = 'fielders_choice') AS DOUBLE) AS events_fielders_choice,
  CAST(count_if(events = 'fielders_choice_out') AS DOUBLE) AS events_fielders_choice_out,
  CAST(count_if(events = 'force_out') AS DOUBLE) AS events_force_out,
  CAST(count_if(events = 'grounded_into_double_play') AS DOUBLE) AS events_grounded_into_double_play,
  CAST(count_if(events = 'hit_by_pitch') AS DOUBLE) AS events_hit_by_pitch,
  CAST(count_if(events = 'home_run') AS DOUBLE) AS events_home_run,
  CAST(count_if(events = 'sac_bunt') AS DOUBLE) AS events_sac_bunt,
  CAST(count_if(events = 'sac_fly') AS DOUBLE) AS events_sac_fly,
  CAST(count_if(events = 'sac_fly_double_play') AS DOUBLE) AS events_sac_fly_double_play,
  CAST(count_if(events = 'single') AS DOUBLE) AS events_single,
  CAST(count_if(events = 'strikeout') AS DOUBLE) AS events_strikeout,
  CAST(count_if(events = 'strikeout_double_play') AS DOUBLE) AS events_strikeout_double_play,
  CAST(count_if(events = 'triple') AS DOUBLE) AS events_triple,
  CAST(count_if(events = 'triple_play') AS DOUBLE) AS events_triple_play,
  CAST(count_if(events = 'truncated_pa') AS DOUBLE) AS events_truncated_pa,
  CAST(count_if(events = 'walk') AS DOUBLE) AS events_walk,
  CAST(count_if(description = 'ball') AS DOUBLE) AS description_ball,
  CAST(count_if(description = 'blocked_ball') AS DOUBLE) AS description_blocked_ball,
  CAST(count_if(description = 'bunt_foul_tip') AS DOUBLE) AS description_bunt_foul_tip,
  CAST(count_if(description = 'called_strike') AS DOUBLE) AS description_called_strike,
  CAST(count_if(description = 'foul') AS DOUBLE) AS description_foul,
  CAST(count_if(description = 'foul_bunt') AS DOUBLE) AS description_foul_bunt,
  CAST(count_if(description = 'foul_tip') AS DOUBLE) AS description_foul_tip,
  CAST(count_if(description = 'hit_by_pitch') AS DOUBLE) AS description_hit_by_pitch,
  CAST(count_if(description = 'hit_into_play') AS DOUBLE) AS description_hit_into_play,
  CAST(count_if(description = 'missed_bunt') AS DOUBLE) AS description_missed_bunt,
  CAST(count_if(description = 'pitchout') AS DOUBLE) AS description_pitchout,
  CAST(count_if(description = 'swinging_strike') AS DOUBLE) AS description_swinging_strike,
  CAST(count_if(description = 'swinging_strike_blocked') AS DOUBLE) AS description_swinging_strike_blocked,
  CAST(2023 AS INTEGER) AS season
FROM t27 GROUP BY batter
