-- Per season (1 April to 30 September) and pitcher: listed code counts and release means.
SELECT CAST(year(game_date) AS INTEGER) AS season, pitcher, CAST(count_if(pitch_type = 'CH') AS DOUBLE) AS pitch_type_CH,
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
  avg(CASE WHEN isnan("release_speed") THEN NULL ELSE "release_speed" END) AS release_speed,
  avg(CASE WHEN isnan("release_pos_x") THEN NULL ELSE "release_pos_x" END) AS release_pos_x,
  avg(CASE WHEN isnan("release_pos_z") THEN NULL ELSE "release_pos_z" END) AS release_pos_z,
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
  CAST(count_if(description = 'swinging_strike_blocked') AS DOUBLE) AS description_swinging_strike_blocked
FROM pitches WHERE month(game_date) BETWEEN 4 AND 9 AND year(game_date) BETWEEN 2022 AND 2024
GROUP BY 1, 2
