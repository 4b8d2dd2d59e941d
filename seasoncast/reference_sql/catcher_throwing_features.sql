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
