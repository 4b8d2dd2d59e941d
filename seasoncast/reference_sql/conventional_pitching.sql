-- Pitching of 2023 with ip >= 10, sparse-null pruning in column order, numeric casts.
WITH t0 AS (SELECT * FROM pitching_season WHERE season = 2023 AND ip >= 10),
n AS (SELECT count(*) AS n FROM pitching_season WHERE season = 2023 AND ip >= 10),
t1 AS (SELECT * FROM t0 WHERE NOT ("idfg" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("idfg" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("age" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("age" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("w" IS NULL) OR NOT ((SELECT count(*) FROM t2 WHERE ("w" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("l" IS NULL) OR NOT ((SELECT count(*) FROM t3 WHERE ("l" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("era" IS NULL OR isnan("era")) OR NOT ((SELECT count(*) FROM t4 WHERE ("era" IS NULL OR isnan("era"))) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("g" IS NULL) OR NOT ((SELECT count(*) FROM t5 WHERE ("g" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("gs" IS NULL) OR NOT ((SELECT count(*) FROM t6 WHERE ("gs" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t8 AS (SELECT * FROM t7 WHERE NOT ("ip" IS NULL OR isnan("ip")) OR NOT ((SELECT count(*) FROM t7 WHERE ("ip" IS NULL OR isnan("ip"))) / (SELECT n FROM n) <= 0.01)),
t9 AS (SELECT * FROM t8 WHERE NOT ("so" IS NULL) OR NOT ((SELECT count(*) FROM t8 WHERE ("so" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t10 AS (SELECT * FROM t9 WHERE NOT ("k_per_9" IS NULL OR isnan("k_per_9")) OR NOT ((SELECT count(*) FROM t9 WHERE ("k_per_9" IS NULL OR isnan("k_per_9"))) / (SELECT n FROM n) <= 0.01)),
t11 AS (SELECT * FROM t10 WHERE NOT ("fip" IS NULL OR isnan("fip")) OR NOT ((SELECT count(*) FROM t10 WHERE ("fip" IS NULL OR isnan("fip"))) / (SELECT n FROM n) <= 0.01)),
t12 AS (SELECT * FROM t11 WHERE NOT ("war" IS NULL OR isnan("war")) OR NOT ((SELECT count(*) FROM t11 WHERE ("war" IS NULL OR isnan("war"))) / (SELECT n FROM n) <= 0.01))
SELECT CAST("idfg" AS BIGINT) AS idfg, CAST(coalesce("age", 0) AS INTEGER) AS age, CAST(coalesce("w", 0) AS INTEGER) AS w, CAST(coalesce("l", 0) AS INTEGER) AS l, CAST(CASE WHEN ("era" IS NULL OR isnan("era")) THEN 0 ELSE "era" END AS FLOAT) AS era, CAST(coalesce("g", 0) AS INTEGER) AS g, CAST(coalesce("gs", 0) AS INTEGER) AS gs, CAST(CASE WHEN ("ip" IS NULL OR isnan("ip")) THEN 0 ELSE "ip" END AS FLOAT) AS ip, CAST(coalesce("so", 0) AS INTEGER) AS so, CAST(CASE WHEN ("k_per_9" IS NULL OR isnan("k_per_9")) THEN 0 ELSE "k_per_9" END AS FLOAT) AS k_per_9, CAST(CASE WHEN ("fip" IS NULL OR isnan("fip")) THEN 0 ELSE "fip" END AS FLOAT) AS fip, CAST(CASE WHEN ("war" IS NULL OR isnan("war")) THEN 0 ELSE "war" END AS FLOAT) AS war, CAST(2023 AS INTEGER) AS season FROM t12
