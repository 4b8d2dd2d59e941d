-- Batting of 2023 with pa >= 1, sparse-null pruning in column order, numeric casts.
WITH t0 AS (SELECT * FROM batting_season WHERE season = 2023 AND pa >= 1),
n AS (SELECT count(*) AS n FROM batting_season WHERE season = 2023 AND pa >= 1),
t1 AS (SELECT * FROM t0 WHERE NOT ("idfg" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("idfg" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("age" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("age" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("g" IS NULL) OR NOT ((SELECT count(*) FROM t2 WHERE ("g" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("pa" IS NULL) OR NOT ((SELECT count(*) FROM t3 WHERE ("pa" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("hr" IS NULL) OR NOT ((SELECT count(*) FROM t4 WHERE ("hr" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("sb" IS NULL) OR NOT ((SELECT count(*) FROM t5 WHERE ("sb" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("bb_pct" IS NULL OR isnan("bb_pct")) OR NOT ((SELECT count(*) FROM t6 WHERE ("bb_pct" IS NULL OR isnan("bb_pct"))) / (SELECT n FROM n) <= 0.01)),
t8 AS (SELECT * FROM t7 WHERE NOT ("k_pct" IS NULL OR isnan("k_pct")) OR NOT ((SELECT count(*) FROM t7 WHERE ("k_pct" IS NULL OR isnan("k_pct"))) / (SELECT n FROM n) <= 0.01)),
t9 AS (SELECT * FROM t8 WHERE NOT ("avg" IS NULL OR isnan("avg")) OR NOT ((SELECT count(*) FROM t8 WHERE ("avg" IS NULL OR isnan("avg"))) / (SELECT n FROM n) <= 0.01)),
t10 AS (SELECT * FROM t9 WHERE NOT ("woba" IS NULL OR isnan("woba")) OR NOT ((SELECT count(*) FROM t9 WHERE ("woba" IS NULL OR isnan("woba"))) / (SELECT n FROM n) <= 0.01)),
t11 AS (SELECT * FROM t10 WHERE NOT ("war" IS NULL OR isnan("war")) OR NOT ((SELECT count(*) FROM t10 WHERE ("war" IS NULL OR isnan("war"))) / (SELECT n FROM n) <= 0.01))
SELECT CAST("idfg" AS BIGINT) AS idfg, CAST(coalesce("age", 0) AS INTEGER) AS age, CAST(coalesce("g", 0) AS INTEGER) AS g, CAST(coalesce("pa", 0) AS INTEGER) AS pa, CAST(coalesce("hr", 0) AS INTEGER) AS hr, CAST(coalesce("sb", 0) AS INTEGER) AS sb, CAST(CASE WHEN ("bb_pct" IS NULL OR isnan("bb_pct")) THEN 0 ELSE "bb_pct" END AS FLOAT) AS bb_pct, CAST(CASE WHEN ("k_pct" IS NULL OR isnan("k_pct")) THEN 0 ELSE "k_pct" END AS FLOAT) AS k_pct, CAST(CASE WHEN ("avg" IS NULL OR isnan("avg")) THEN 0 ELSE "avg" END AS FLOAT) AS avg, CAST(CASE WHEN ("woba" IS NULL OR isnan("woba")) THEN 0 ELSE "woba" END AS FLOAT) AS woba, CAST(CASE WHEN ("war" IS NULL OR isnan("war")) THEN 0 ELSE "war" END AS FLOAT) AS war, CAST(2023 AS INTEGER) AS season FROM t11
