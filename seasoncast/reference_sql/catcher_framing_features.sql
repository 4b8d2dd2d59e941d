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
