-- Fielding profile of 2023: catch probability, jump, throwing and framing features,
-- full-outer-joined on player_id in that order, every missing feature 0.
WITH cp AS (
-- Catch probability of 2023, cleaned, outs above average left out.
WITH t0 AS (SELECT * FROM catch_probability WHERE year = 2023),
n AS (SELECT count(*) AS n FROM catch_probability WHERE year = 2023),
t1 AS (SELECT * FROM t0 WHERE NOT ("player_id" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("player_id" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("n_opp_1star" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("n_opp_1star" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("n_1star_percent" IS NULL OR isnan("n_1star_percent")) OR NOT ((SELECT count(*) FROM t2 WHERE ("n_1star_percent" IS NULL OR isnan("n_1star_percent"))) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("n_opp_2star" IS NULL) OR NOT ((SELECT count(*) FROM t3 WHERE ("n_opp_2star" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("n_2star_percent" IS NULL OR isnan("n_2star_percent")) OR NOT ((SELECT count(*) FROM t4 WHERE ("n_2star_percent" IS NULL OR isnan("n_2star_percent"))) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("n_opp_3star" IS NULL) OR NOT ((SELECT count(*) FROM t5 WHERE ("n_opp_3star" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("n_3star_percent" IS NULL OR isnan("n_3star_percent")) OR NOT ((SELECT count(*) FROM t6 WHERE ("n_3star_percent" IS NULL OR isnan("n_3star_percent"))) / (SELECT n FROM n) <= 0.01)),
t8 AS (SELECT * FROM t7 WHERE NOT ("n_opp_4star" IS NULL) OR NOT ((SELECT count(*) FROM t7 WHERE ("n_opp_4star" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t9 AS (SELECT * FROM t8 WHERE NOT ("n_4star_percent" IS NULL OR isnan("n_4star_percent")) OR NOT ((SELECT count(*) FROM t8 WHERE ("n_4star_percent" IS NULL OR isnan("n_4star_percent"))) / (SELECT n FROM n) <= 0.01)),
t10 AS (SELECT * FROM t9 WHERE NOT ("n_opp_5star" IS NULL) OR NOT ((SELECT count(*) FROM t9 WHERE ("n_opp_5star" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t11 AS (SELECT * FROM t10 WHERE NOT ("n_5star_percent" IS NULL OR isnan("n_5star_percent")) OR NOT ((SELECT count(*) FROM t10 WHERE ("n_5star_percent" IS NULL OR isnan("n_5star_percent"))) / (SELECT n FROM n) <= 0.01))
SELECT CAST("player_id" AS BIGINT) AS player_id, CAST(coalesce("n_opp_1star", 0) AS INTEGER) AS n_opp_1star, CAST(CASE WHEN ("n_1star_percent" IS NULL OR isnan("n_1star_percent")) THEN 0 ELSE "n_1star_percent" END AS FLOAT) AS n_1star_percent, CAST(coalesce("n_opp_2star", 0) AS INTEGER) AS n_opp_2star, CAST(CASE WHEN ("n_2star_percent" IS NULL OR isnan("n_2star_percent")) THEN 0 ELSE "n_2star_percent" END AS FLOAT) AS n_2star_percent, CAST(coalesce("n_opp_3star", 0) AS INTEGER) AS n_opp_3star, CAST(CASE WHEN ("n_3star_percent" IS NULL OR isnan("n_3star_percent")) THEN 0 ELSE "n_3star_percent" END AS FLOAT) AS n_3star_percent, CAST(coalesce("n_opp_4star", 0) AS INTEGER) AS n_opp_4star, CAST(CASE WHEN ("n_4star_percent" IS NULL OR isnan("n_4star_percent")) THEN 0 ELSE "n_4star_percent" END AS FLOAT) AS n_4star_percent, CAST(coalesce("n_opp_5star", 0) AS INTEGER) AS n_opp_5star, CAST(CASE WHEN ("n_5star_percent" IS NULL OR isnan("n_5star_percent")) THEN 0 ELSE "n_5star_percent" END AS FLOAT) AS n_5star_percent, CAST(2023 AS INTEGER) AS season FROM t11
),
oj AS (
-- Outfielder jump of 2023, cleaned, fielder id renamed player_id.
WITH t0 AS (SELECT * FROM outfield_jump WHERE year = 2023),
n AS (SELECT count(*) AS n FROM outfield_jump WHERE year = 2023),
t1 AS (SELECT * FROM t0 WHERE NOT ("resp_fielder_id" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("resp_fielder_id" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("n" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("n" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("rel_league_reaction_distance" IS NULL OR isnan("rel_league_reaction_distance")) OR NOT ((SELECT count(*) FROM t2 WHERE ("rel_league_reaction_distance" IS NULL OR isnan("rel_league_reaction_distance"))) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("rel_league_burst_distance" IS NULL OR isnan("rel_league_burst_distance")) OR NOT ((SELECT count(*) FROM t3 WHERE ("rel_league_burst_distance" IS NULL OR isnan("rel_league_burst_distance"))) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("rel_league_routing_distance" IS NULL OR isnan("rel_league_routing_distance")) OR NOT ((SELECT count(*) FROM t4 WHERE ("rel_league_routing_distance" IS NULL OR isnan("rel_league_routing_distance"))) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("rel_league_bootup_distance" IS NULL OR isnan("rel_league_bootup_distance")) OR NOT ((SELECT count(*) FROM t5 WHERE ("rel_league_bootup_distance" IS NULL OR isnan("rel_league_bootup_distance"))) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("f_bootup_distance" IS NULL OR isnan("f_bootup_distance")) OR NOT ((SELECT count(*) FROM t6 WHERE ("f_bootup_distance" IS NULL OR isnan("f_bootup_distance"))) / (SELECT n FROM n) <= 0.01))
SELECT CAST("resp_fielder_id" AS BIGINT) AS player_id, CAST(coalesce("n", 0) AS INTEGER) AS n, CAST(CASE WHEN ("rel_league_reaction_distance" IS NULL OR isnan("rel_league_reaction_distance")) THEN 0 ELSE "rel_league_reaction_distance" END AS FLOAT) AS rel_league_reaction_distance, CAST(CASE WHEN ("rel_league_burst_distance" IS NULL OR isnan("rel_league_burst_distance")) THEN 0 ELSE "rel_league_burst_distance" END AS FLOAT) AS rel_league_burst_distance, CAST(CASE WHEN ("rel_league_routing_distance" IS NULL OR isnan("rel_league_routing_distance")) THEN 0 ELSE "rel_league_routing_distance" END AS FLOAT) AS rel_league_routing_distance, CAST(CASE WHEN ("rel_league_bootup_distance" IS NULL OR isnan("rel_league_bootup_distance")) THEN 0 ELSE "rel_league_bootup_distance" END AS FLOAT) AS rel_league_bootup_distance, CAST(CASE WHEN ("f_bootup_distance" IS NULL OR isnan("f_bootup_distance")) THEN 0 ELSE "f_bootup_distance" END AS FLOAT) AS f_bootup_distance, CAST(2023 AS INTEGER) AS season FROM t7
),
ct AS (
-- Catcher throwing of 2023, cleaned; the names take part in pruning and are then left out.
WITH t0 AS (SELECT * FROM catcher_throwing WHERE season = 2023),
n AS (SELECT count(*) AS n FROM catcher_throwing WHERE season = 2023),
t1 AS (SELECT * FROM t0 WHERE NOT ("player_id" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("player_id" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t1_player AS (SELECT * FROM t1 WHERE NOT ("player_name" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("player_name" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t1_team AS (SELECT * FROM t1_player WHERE NOT ("team_name" IS NULL) OR NOT ((SELECT count(*) FROM t1_player WHERE ("team_name" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1_team WHERE NOT ("start_year" IS NULL) OR NOT ((SELECT count(*) FROM t1_team WHERE ("start_year" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("end_year" IS NULL) OR NOT ((SELECT count(*) FROM t2 WHERE ("end_year" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("sb_attempts" IS NULL) OR NOT ((SELECT count(*) FROM t3 WHERE ("sb_attempts" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("catcher_stealing_runs" IS NULL OR isnan("catcher_stealing_runs")) OR NOT ((SELECT count(*) FROM t4 WHERE ("catcher_stealing_runs" IS NULL OR isnan("catcher_stealing_runs"))) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("caught_stealing_above_average" IS NULL OR isnan("caught_stealing_above_average")) OR NOT ((SELECT count(*) FROM t5 WHERE ("caught_stealing_above_average" IS NULL OR isnan("caught_stealing_above_average"))) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("n_cs" IS NULL) OR NOT ((SELECT count(*) FROM t6 WHERE ("n_cs" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t8 AS (SELECT * FROM t7 WHERE NOT ("rate_cs" IS NULL OR isnan("rate_cs")) OR NOT ((SELECT count(*) FROM t7 WHERE ("rate_cs" IS NULL OR isnan("rate_cs"))) / (SELECT n FROM n) <= 0.01)),
t9 AS (SELECT * FROM t8 WHERE NOT ("est_cs_pct" IS NULL OR isnan("est_cs_pct")) OR NOT ((SELECT count(*) FROM t8 WHERE ("est_cs_pct" IS NULL OR isnan("est_cs_pct"))) / (SELECT n FROM n) <= 0.01)),
t10 AS (SELECT * FROM t9 WHERE NOT ("cs_aa_per_throw" IS NULL OR isnan("cs_aa_per_throw")) OR NOT ((SELECT count(*) FROM t9 WHERE ("cs_aa_per_throw" IS NULL OR isnan("cs_aa_per_throw"))) / (SELECT n FROM n) <= 0.01)),
t11 AS (SELECT * FROM t10 WHERE NOT ("seasonal_runner_speed" IS NULL OR isnan("seasonal_runner_speed")) OR NOT ((SELECT count(*) FROM t10 WHERE ("seasonal_runner_speed" IS NULL OR isnan("seasonal_runner_speed"))) / (SELECT n FROM n) <= 0.01)),
t12 AS (SELECT * FROM t11 WHERE NOT ("runner_distance_from_second" IS NULL OR isnan("runner_distance_from_second")) OR NOT ((SELECT count(*) FROM t11 WHERE ("runner_distance_from_second" IS NULL OR isnan("runner_distance_from_second"))) / (SELECT n FROM n) <= 0.01)),
t13 AS (SELECT * FROM t12 WHERE NOT ("pop_time" IS NULL OR isnan("pop_time")) OR NOT ((SELECT count(*) FROM t12 WHERE ("pop_time" IS NULL OR isnan("pop_time"))) / (SELECT n FROM n) <= 0.01)),
t14 AS (SELECT * FROM t13 WHERE NOT ("exchange_time" IS NULL OR isnan("exchange_time")) OR NOT ((SELECT count(*) FROM t13 WHERE ("exchange_time" IS NULL OR isnan("exchange_time"))) / (SELECT n FROM n) <= 0.01)),
t15 AS (SELECT * FROM t14 WHERE NOT ("arm_strength" IS NULL OR isnan("arm_strength")) OR NOT ((SELECT count(*) FROM t14 WHERE ("arm_strength" IS NULL OR isnan("arm_strength"))) / (SELECT n FROM n) <= 0.01)),
t16 AS (SELECT * FROM t15 WHERE NOT ("n_xcs_with_flight_over_xcs" IS NULL OR isnan("n_xcs_with_flight_over_xcs")) OR NOT ((SELECT count(*) FROM t15 WHERE ("n_xcs_with_flight_over_xcs" IS NULL OR isnan("n_xcs_with_flight_over_xcs"))) / (SELECT n FROM n) <= 0.01)),
t17 AS (SELECT * FROM t16 WHERE NOT ("n_xcs_with_exchange_over_xcs" IS NULL OR isnan("n_xcs_with_exchange_over_xcs")) OR NOT ((SELECT count(*) FROM t16 WHERE ("n_xcs_with_exchange_over_xcs" IS NULL OR isnan("n_xcs_with_exchange_over_xcs"))) / (SELECT n FROM n) <= 0.01)),
t18 AS (SELECT * FROM t17 WHERE NOT ("n_xcs_with_accuracy_over_xcs" IS NULL OR isnan("n_xcs_with_accuracy_over_xcs")) OR NOT ((SELECT count(*) FROM t17 WHERE ("n_xcs_with_accuracy_over_xcs" IS NULL OR isnan("n_xcs_with_accuracy_over_xcs"))) / (SELECT n FROM n) <= 0.01)),
t19 AS (SELECT * FROM t18 WHERE NOT ("n_xcs_with_ground_other_over_xcs" IS NULL OR isnan("n_xcs_with_ground_other_over_xcs")) OR NOT ((SELECT count(*) FROM t18 WHERE ("n_xcs_with_ground_other_over_xcs" IS NULL OR isnan("n_xcs_with_ground_other_over_xcs"))) / (SELECT n FROM n) <= 0.01)),
t20 AS (SELECT * FROM t19 WHERE NOT ("n_xcs_with_onfly_other_over_xcs" IS NULL OR isnan("n_xcs_with_onfly_other_over_xcs")) OR NOT ((SELECT count(*) FROM t19 WHERE ("n_xcs_with_onfly_other_over_xcs" IS NULL OR isnan("n_xcs_with_onfly_other_over_xcs"))) / (SELECT n FROM n) <= 0.01)),
t21 AS (SELECT * FROM t20 WHERE NOT ("n_xcs_with_untracked_other_over_xcs" IS NULL OR isnan("n_xcs_with_untracked_other_over_xcs")) OR NOT ((SELECT count(*) FROM t20 WHERE ("n_xcs_with_untracked_other_over_xcs" IS NULL OR isnan("n_xcs_with_untracked_other_over_xcs"))) / (SELECT n FROM n) <= 0.01))
SELECT CAST("player_id" AS BIGINT) AS player_id, CAST(coalesce("start_year", 0) AS INTEGER) AS start_year, CAST(coalesce("end_year", 0) AS INTEGER) AS end_year, CAST(coalesce("sb_attempts", 0) AS INTEGER) AS sb_attempts, CAST(CASE WHEN ("catcher_stealing_runs" IS NULL OR isnan("catcher_stealing_runs")) THEN 0 ELSE "catcher_stealing_runs" END AS FLOAT) AS catcher_stealing_runs, CAST(CASE WHEN ("caught_stealing_above_average" IS NULL OR isnan("caught_stealing_above_average")) THEN 0 ELSE "caught_stealing_above_average" END AS FLOAT) AS caught_stealing_above_average, CAST(coalesce("n_cs", 0) AS INTEGER) AS n_cs, CAST(CASE WHEN ("rate_cs" IS NULL OR isnan("rate_cs")) THEN 0 ELSE "rate_cs" END AS FLOAT) AS rate_cs, CAST(CASE WHEN ("est_cs_pct" IS NULL OR isnan("est_cs_pct")) THEN 0 ELSE "est_cs_pct" END AS FLOAT) AS est_cs_pct, CAST(CASE WHEN ("cs_aa_per_throw" IS NULL OR isnan("cs_aa_per_throw")) THEN 0 ELSE "cs_aa_per_throw" END AS FLOAT) AS cs_aa_per_throw, CAST(CASE WHEN ("seasonal_runner_speed" IS NULL OR isnan("seasonal_runner_speed")) THEN 0 ELSE "seasonal_runner_speed" END AS FLOAT) AS seasonal_runner_speed, CAST(CASE WHEN ("runner_distance_from_second" IS NULL OR isnan("runner_distance_from_second")) THEN 0 ELSE "runner_distance_from_second" END AS FLOAT) AS runner_distance_from_second, CAST(CASE WHEN ("pop_time" IS NULL OR isnan("pop_time")) THEN 0 ELSE "pop_time" END AS FLOAT) AS pop_time, CAST(CASE WHEN ("exchange_time" IS NULL OR isnan("exchange_time")) THEN 0 ELSE "exchange_time" END AS FLOAT) AS exchange_time, CAST(CASE WHEN ("arm_strength" IS NULL OR isnan("arm_strength")) THEN 0 ELSE "arm_strength" END AS FLOAT) AS arm_strength, CAST(CASE WHEN ("n_xcs_with_flight_over_xcs" IS NULL OR isnan("n_xcs_with_flight_over_xcs")) THEN 0 ELSE "n_xcs_with_flight_over_xcs" END AS FLOAT) AS n_xcs_with_flight_over_xcs, CAST(CASE WHEN ("n_xcs_with_exchange_over_xcs" IS NULL OR isnan("n_xcs_with_exchange_over_xcs")) THEN 0 ELSE "n_xcs_with_exchange_over_xcs" END AS FLOAT) AS n_xcs_with_exchange_over_xcs, CAST(CASE WHEN ("n_xcs_with_accuracy_over_xcs" IS NULL OR isnan("n_xcs_with_accuracy_over_xcs")) THEN 0 ELSE "n_xcs_with_accuracy_over_xcs" END AS FLOAT) AS n_xcs_with_accuracy_over_xcs, CAST(CASE WHEN ("n_xcs_with_ground_other_over_xcs" IS NULL OR isnan("n_xcs_with_ground_other_over_xcs")) THEN 0 ELSE "n_xcs_with_ground_other_over_xcs" END AS FLOAT) AS n_xcs_with_ground_other_over_xcs, CAST(CASE WHEN ("n_xcs_with_onfly_other_over_xcs" IS NULL OR isnan("n_xcs_with_onfly_other_over_xcs")) THEN 0 ELSE "n_xcs_with_onfly_other_over_xcs" END AS FLOAT) AS n_xcs_with_onfly_other_over_xcs, CAST(CASE WHEN ("n_xcs_with_untracked_other_over_xcs" IS NULL OR isnan("n_xcs_with_untracked_other_over_xcs")) THEN 0 ELSE "n_xcs_with_untracked_other_over_xcs" END AS FLOAT) AS n_xcs_with_untracked_other_over_xcs, CAST(2023 AS INTEGER) AS season FROM t21
),
cf AS (
-- Catcher framing of 2023, textual id made a bigint, cleaned.
WITH t0 AS (SELECT * REPLACE (CAST(CAST(player_id AS DECIMAL(38,6)) AS BIGINT) AS player_id) FROM catcher_framing WHERE year = 2023),
n AS (SELECT count(*) AS n FROM catcher_framing WHERE year = 2023),
t1 AS (SELECT * FROM t0 WHERE NOT ("player_id" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("player_id" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("n_called_pitches" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("n_called_pitches" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("runs_extra_strikes" IS NULL OR isnan("runs_extra_strikes")) OR NOT ((SELECT count(*) FROM t2 WHERE ("runs_extra_strikes" IS NULL OR isnan("runs_extra_strikes"))) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("strike_rate" IS NULL OR isnan("strike_rate")) OR NOT ((SELECT count(*) FROM t3 WHERE ("strike_rate" IS NULL OR isnan("strike_rate"))) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("strike_rate_11" IS NULL OR isnan("strike_rate_11")) OR NOT ((SELECT count(*) FROM t4 WHERE ("strike_rate_11" IS NULL OR isnan("strike_rate_11"))) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("strike_rate_12" IS NULL OR isnan("strike_rate_12")) OR NOT ((SELECT count(*) FROM t5 WHERE ("strike_rate_12" IS NULL OR isnan("strike_rate_12"))) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("strike_rate_13" IS NULL OR isnan("strike_rate_13")) OR NOT ((SELECT count(*) FROM t6 WHERE ("strike_rate_13" IS NULL OR isnan("strike_rate_13"))) / (SELECT n FROM n) <= 0.01)),
t8 AS (SELECT * FROM t7 WHERE NOT ("strike_rate_14" IS NULL OR isnan("strike_rate_14")) OR NOT ((SELECT count(*) FROM t7 WHERE ("strike_rate_14" IS NULL OR isnan("strike_rate_14"))) / (SELECT n FROM n) <= 0.01)),
t9 AS (SELECT * FROM t8 WHERE NOT ("strike_rate_16" IS NULL OR isnan("strike_rate_16")) OR NOT ((SELECT count(*) FROM t8 WHERE ("strike_rate_16" IS NULL OR isnan("strike_rate_16"))) / (SELECT n FROM n) <= 0.01)),
t10 AS (SELECT * FROM t9 WHERE NOT ("strike_rate_17" IS NULL OR isnan("strike_rate_17")) OR NOT ((SELECT count(*) FROM t9 WHERE ("strike_rate_17" IS NULL OR isnan("strike_rate_17"))) / (SELECT n FROM n) <= 0.01)),
t11 AS (SELECT * FROM t10 WHERE NOT ("strike_rate_18" IS NULL OR isnan("strike_rate_18")) OR NOT ((SELECT count(*) FROM t10 WHERE ("strike_rate_18" IS NULL OR isnan("strike_rate_18"))) / (SELECT n FROM n) <= 0.01)),
t12 AS (SELECT * FROM t11 WHERE NOT ("strike_rate_19" IS NULL OR isnan("strike_rate_19")) OR NOT ((SELECT count(*) FROM t11 WHERE ("strike_rate_19" IS NULL OR isnan("strike_rate_19"))) / (SELECT n FROM n) <= 0.01))
SELECT CAST("player_id" AS BIGINT) AS player_id, CAST(coalesce("n_called_pitches", 0) AS INTEGER) AS n_called_pitches, CAST(CASE WHEN ("runs_extra_strikes" IS NULL OR isnan("runs_extra_strikes")) THEN 0 ELSE "runs_extra_strikes" END AS FLOAT) AS runs_extra_strikes, CAST(CASE WHEN ("strike_rate" IS NULL OR isnan("strike_rate")) THEN 0 ELSE "strike_rate" END AS FLOAT) AS strike_rate, CAST(CASE WHEN ("strike_rate_11" IS NULL OR isnan("strike_rate_11")) THEN 0 ELSE "strike_rate_11" END AS FLOAT) AS strike_rate_11, CAST(CASE WHEN ("strike_rate_12" IS NULL OR isnan("strike_rate_12")) THEN 0 ELSE "strike_rate_12" END AS FLOAT) AS strike_rate_12, CAST(CASE WHEN ("strike_rate_13" IS NULL OR isnan("strike_rate_13")) THEN 0 ELSE "strike_rate_13" END AS FLOAT) AS strike_rate_13, CAST(CASE WHEN ("strike_rate_14" IS NULL OR isnan("strike_rate_14")) THEN 0 ELSE "strike_rate_14" END AS FLOAT) AS strike_rate_14, CAST(CASE WHEN ("strike_rate_16" IS NULL OR isnan("strike_rate_16")) THEN 0 ELSE "strike_rate_16" END AS FLOAT) AS strike_rate_16, CAST(CASE WHEN ("strike_rate_17" IS NULL OR isnan("strike_rate_17")) THEN 0 ELSE "strike_rate_17" END AS FLOAT) AS strike_rate_17, CAST(CASE WHEN ("strike_rate_18" IS NULL OR isnan("strike_rate_18")) THEN 0 ELSE "strike_rate_18" END AS FLOAT) AS strike_rate_18, CAST(CASE WHEN ("strike_rate_19" IS NULL OR isnan("strike_rate_19")) THEN 0 ELSE "strike_rate_19" END AS FLOAT) AS strike_rate_19, CAST(2023 AS INTEGER) AS season FROM t12
)
SELECT player_id,
  coalesce("n_opp_1star", 0) AS "n_opp_1star",
  coalesce("n_1star_percent", 0) AS "n_1star_percent",
  coalesce("n_opp_2star", 0) AS "n_opp_2star",
  coalesce("n_2star_percent", 0) AS "n_2star_percent",
  coalesce("n_opp_3star", 0) AS "n_opp_3star",
  coalesce("n_3star_percent", 0) AS "n_3star_percent",
  coalesce("n_opp_4star", 0) AS "n_opp_4star",
  coalesce("n_4star_percent", 0) AS "n_4star_percent",
  coalesce("n_opp_5star", 0) AS "n_opp_5star",
  coalesce("n_5star_percent", 0) AS "n_5star_percent",
  coalesce("n", 0) AS "n",
  coalesce("rel_league_reaction_distance", 0) AS "rel_league_reaction_distance",
  coalesce("rel_league_burst_distance", 0) AS "rel_league_burst_distance",
  coalesce("rel_league_routing_distance", 0) AS "rel_league_routing_distance",
  coalesce("rel_league_bootup_distance", 0) AS "rel_league_bootup_distance",
  coalesce("f_bootup_distance", 0) AS "f_bootup_distance",
  coalesce("start_year", 0) AS "start_year",
  coalesce("end_year", 0) AS "end_year",
  coalesce("sb_attempts", 0) AS "sb_attempts",
  coalesce("catcher_stealing_runs", 0) AS "catcher_stealing_runs",
  coalesce("caught_stealing_above_average", 0) AS "caught_stealing_above_average",
  coalesce("n_cs", 0) AS "n_cs",
  coalesce("rate_cs", 0) AS "rate_cs",
  coalesce("est_cs_pct", 0) AS "est_cs_pct",
  coalesce("cs_aa_per_throw", 0) AS "cs_aa_per_throw",
  coalesce("seasonal_runner_speed", 0) AS "seasonal_runner_speed",
  coalesce("runner_distance_from_second", 0) AS "runner_distance_from_second",
  coalesce("pop_time", 0) AS "pop_time",
  coalesce("exchange_time", 0) AS "exchange_time",
  coalesce("arm_strength", 0) AS "arm_strength",
  coalesce("n_xcs_with_flight_over_xcs", 0) AS "n_xcs_with_flight_over_xcs",
  coalesce("n_xcs_with_exchange_over_xcs", 0) AS "n_xcs_with_exchange_over_xcs",
  coalesce("n_xcs_with_accuracy_over_xcs", 0) AS "n_xcs_with_accuracy_over_xcs",
  coalesce("n_xcs_with_ground_other_over_xcs", 0) AS "n_xcs_with_ground_other_over_xcs",
  coalesce("n_xcs_with_onfly_other_over_xcs", 0) AS "n_xcs_with_onfly_other_over_xcs",
  coalesce("n_xcs_with_untracked_other_over_xcs", 0) AS "n_xcs_with_untracked_other_over_xcs",
  coalesce("n_called_pitches", 0) AS "n_called_pitches",
  coalesce("runs_extra_strikes", 0) AS "runs_extra_strikes",
  coalesce("strike_rate", 0) AS "strike_rate",
  coalesce("strike_rate_11", 0) AS "strike_rate_11",
  coalesce("strike_rate_12", 0) AS "strike_rate_12",
  coalesce("strike_rate_13", 0) AS "strike_rate_13",
  coalesce("strike_rate_14", 0) AS "strike_rate_14",
  coalesce("strike_rate_16", 0) AS "strike_rate_16",
  coalesce("strike_rate_17", 0) AS "strike_rate_17",
  coalesce("strike_rate_18", 0) AS "strike_rate_18",
  coalesce("strike_rate_19", 0) AS "strike_rate_19",
  CAST(2023 AS INTEGER) AS season
FROM cp FULL OUTER JOIN oj USING (player_id) FULL OUTER JOIN ct USING (player_id) FULL OUTER JOIN cf USING (player_id)
