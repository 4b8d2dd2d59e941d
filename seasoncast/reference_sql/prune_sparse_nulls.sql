-- Rows of pitching_season kept by sparse-null pruning (1%) in column order.
WITH t0 AS (SELECT * FROM pitching_season),
n AS (SELECT count(*) AS n FROM pitching_season),
t1 AS (SELECT * FROM t0 WHERE NOT ("idfg" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("idfg" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("season" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("season" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("name" IS NULL) OR NOT ((SELECT count(*) FROM t2 WHERE ("name" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("team" IS NULL) OR NOT ((SELECT count(*) FROM t3 WHERE ("team" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("age" IS NULL) OR NOT ((SELECT count(*) FROM t4 WHERE ("age" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("w" IS NULL) OR NOT ((SELECT count(*) FROM t5 WHERE ("w" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("l" IS NULL) OR NOT ((SELECT count(*) FROM t6 WHERE ("l" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t8 AS (SELECT * FROM t7 WHERE NOT ("era" IS NULL OR isnan("era")) OR NOT ((SELECT count(*) FROM t7 WHERE ("era" IS NULL OR isnan("era"))) / (SELECT n FROM n) <= 0.01)),
t9 AS (SELECT * FROM t8 WHERE NOT ("g" IS NULL) OR NOT ((SELECT count(*) FROM t8 WHERE ("g" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t10 AS (SELECT * FROM t9 WHERE NOT ("gs" IS NULL) OR NOT ((SELECT count(*) FROM t9 WHERE ("gs" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t11 AS (SELECT * FROM t10 WHERE NOT ("ip" IS NULL OR isnan("ip")) OR NOT ((SELECT count(*) FROM t10 WHERE ("ip" IS NULL OR isnan("ip"))) / (SELECT n FROM n) <= 0.01)),
t12 AS (SELECT * FROM t11 WHERE NOT ("so" IS NULL) OR NOT ((SELECT count(*) FROM t11 WHERE ("so" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t13 AS (SELECT * FROM t12 WHERE NOT ("k_per_9" IS NULL OR isnan("k_per_9")) OR NOT ((SELECT count(*) FROM t12 WHERE ("k_per_9" IS NULL OR isnan("k_per_9"))) / (SELECT n FROM n) <= 0.01)),
t14 AS (SELECT * FROM t13 WHERE NOT ("fip" IS NULL OR isnan("fip")) OR NOT ((SELECT count(*) FROM t13 WHERE ("fip" IS NULL OR isnan("fip"))) / (SELECT n FROM n) <= 0.01)),
t15 AS (SELECT * FROM t14 WHERE NOT ("wpa_li" IS NULL OR isnan("wpa_li")) OR NOT ((SELECT count(*) FROM t14 WHERE ("wpa_li" IS NULL OR isnan("wpa_li"))) / (SELECT n FROM n) <= 0.01)),
t16 AS (SELECT * FROM t15 WHERE NOT ("fa_pct_sc" IS NULL OR isnan("fa_pct_sc")) OR NOT ((SELECT count(*) FROM t15 WHERE ("fa_pct_sc" IS NULL OR isnan("fa_pct_sc"))) / (SELECT n FROM n) <= 0.01)),
t17 AS (SELECT * FROM t16 WHERE NOT ("stuff_plus" IS NULL OR isnan("stuff_plus")) OR NOT ((SELECT count(*) FROM t16 WHERE ("stuff_plus" IS NULL OR isnan("stuff_plus"))) / (SELECT n FROM n) <= 0.01)),
t18 AS (SELECT * FROM t17 WHERE NOT ("war" IS NULL OR isnan("war")) OR NOT ((SELECT count(*) FROM t17 WHERE ("war" IS NULL OR isnan("war"))) / (SELECT n FROM n) <= 0.01))
SELECT * FROM t18
