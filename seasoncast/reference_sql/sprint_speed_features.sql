-- Sprint speed of 2023 (at least one competitive run), cleaned: rows missing a value in a
-- column where missing values are rare dropped column by column in table order; one 0/1
-- column per position seen (missing position as None); other holes 0.
SELECT COLUMNS(lambda c: c NOT LIKE 'position\_%' ESCAPE '\' AND c <> 'rid'),
  CAST(coalesce(COLUMNS('^position_'), 0.0) AS DOUBLE),
  CAST(2023 AS INTEGER) AS season
FROM (PIVOT (
WITH t0 AS (SELECT *, row_number() OVER () AS rid FROM sprint_speed WHERE season = 2023 AND competitive_runs >= 1),
n AS (SELECT count(*) AS n FROM t0),
t1 AS (SELECT * FROM t0 WHERE NOT ("player_id" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("player_id" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("position" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("position" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("age" IS NULL) OR NOT ((SELECT count(*) FROM t2 WHERE ("age" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("competitive_runs" IS NULL) OR NOT ((SELECT count(*) FROM t3 WHERE ("competitive_runs" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("bolts" IS NULL) OR NOT ((SELECT count(*) FROM t4 WHERE ("bolts" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("hp_to_1b" IS NULL OR isnan("hp_to_1b")) OR NOT ((SELECT count(*) FROM t5 WHERE ("hp_to_1b" IS NULL OR isnan("hp_to_1b"))) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("sprint_speed" IS NULL OR isnan("sprint_speed")) OR NOT ((SELECT count(*) FROM t6 WHERE ("sprint_speed" IS NULL OR isnan("sprint_speed"))) / (SELECT n FROM n) <= 0.01)),
cleaned AS (SELECT rid, CAST("player_id" AS BIGINT) AS player_id, 'position_' || coalesce("position", 'None') AS level, CAST(coalesce("age", 0) AS INTEGER) AS "age", CAST(coalesce("competitive_runs", 0) AS INTEGER) AS "competitive_runs", CAST(coalesce("bolts", 0) AS INTEGER) AS "bolts", CAST(CASE WHEN ("hp_to_1b" IS NULL OR isnan("hp_to_1b")) THEN 0 ELSE "hp_to_1b" END AS FLOAT) AS "hp_to_1b", CAST(CASE WHEN ("sprint_speed" IS NULL OR isnan("sprint_speed")) THEN 0 ELSE "sprint_speed" END AS FLOAT) AS "sprint_speed" FROM t7)
SELECT * FROM cleaned
) ON level USING max(1.0))
