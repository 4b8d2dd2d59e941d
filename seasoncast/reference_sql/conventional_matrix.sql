-- Conventional matrix of 2023: cleaned batting and pitching full-outer-joined on idfg
-- (shared names suffixed _h and _p, batting WAR kept), keyed by the tracking id of the
-- batting idfg (first register row by reg_order); unmapped rows dropped, holes 0.
WITH bat AS (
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
),
pit AS (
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
),
first_match AS (
  SELECT key_fangraphs, key_mlbam FROM (
    SELECT key_fangraphs, key_mlbam,
           row_number() OVER (PARTITION BY key_fangraphs ORDER BY reg_order) AS rn
    FROM player_register WHERE key_fangraphs IS NOT NULL) WHERE rn = 1
),
joined AS (
  SELECT CAST(m.key_mlbam AS BIGINT) AS player_id,
    coalesce(bat."age", 0) AS "age_h",
    coalesce(bat."g", 0) AS "g_h",
    coalesce(bat."pa", 0) AS "pa",
    coalesce(bat."hr", 0) AS "hr",
    coalesce(bat."sb", 0) AS "sb",
    coalesce(bat."bb_pct", 0) AS "bb_pct",
    coalesce(bat."k_pct", 0) AS "k_pct",
    coalesce(bat."avg", 0) AS "avg",
    coalesce(bat."woba", 0) AS "woba",
    coalesce(bat."war", 0) AS "war",
    coalesce(pit."age", 0) AS "age_p",
    coalesce(pit."w", 0) AS "w",
    coalesce(pit."l", 0) AS "l",
    coalesce(pit."era", 0) AS "era",
    coalesce(pit."g", 0) AS "g_p",
    coalesce(pit."gs", 0) AS "gs",
    coalesce(pit."ip", 0) AS "ip",
    coalesce(pit."so", 0) AS "so",
    coalesce(pit."k_per_9", 0) AS "k_per_9",
    coalesce(pit."fip", 0) AS "fip"
  FROM bat FULL OUTER JOIN pit ON bat.idfg = pit.idfg
  LEFT JOIN first_match m ON m.key_fangraphs = bat.idfg
)
SELECT *, CAST(2023 AS INTEGER) AS season FROM joined WHERE player_id IS NOT NULL
