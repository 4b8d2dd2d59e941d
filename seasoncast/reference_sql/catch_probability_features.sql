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
