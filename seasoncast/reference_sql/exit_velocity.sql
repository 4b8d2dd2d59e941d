-- Contact allowed in 2023, cleaned.
WITH t0 AS (SELECT * FROM pitcher_contact WHERE year = 2023),
n AS (SELECT count(*) AS n FROM pitcher_contact WHERE year = 2023),
t1 AS (SELECT * FROM t0 WHERE NOT ("player_id" IS NULL) OR NOT ((SELECT count(*) FROM t0 WHERE ("player_id" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t2 AS (SELECT * FROM t1 WHERE NOT ("attempts" IS NULL) OR NOT ((SELECT count(*) FROM t1 WHERE ("attempts" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t3 AS (SELECT * FROM t2 WHERE NOT ("avg_hit_angle" IS NULL OR isnan("avg_hit_angle")) OR NOT ((SELECT count(*) FROM t2 WHERE ("avg_hit_angle" IS NULL OR isnan("avg_hit_angle"))) / (SELECT n FROM n) <= 0.01)),
t4 AS (SELECT * FROM t3 WHERE NOT ("anglesweetspotpercent" IS NULL OR isnan("anglesweetspotpercent")) OR NOT ((SELECT count(*) FROM t3 WHERE ("anglesweetspotpercent" IS NULL OR isnan("anglesweetspotpercent"))) / (SELECT n FROM n) <= 0.01)),
t5 AS (SELECT * FROM t4 WHERE NOT ("max_hit_speed" IS NULL OR isnan("max_hit_speed")) OR NOT ((SELECT count(*) FROM t4 WHERE ("max_hit_speed" IS NULL OR isnan("max_hit_speed"))) / (SELECT n FROM n) <= 0.01)),
t6 AS (SELECT * FROM t5 WHERE NOT ("avg_hit_speed" IS NULL OR isnan("avg_hit_speed")) OR NOT ((SELECT count(*) FROM t5 WHERE ("avg_hit_speed" IS NULL OR isnan("avg_hit_speed"))) / (SELECT n FROM n) <= 0.01)),
t7 AS (SELECT * FROM t6 WHERE NOT ("ev95percent" IS NULL OR isnan("ev95percent")) OR NOT ((SELECT count(*) FROM t6 WHERE ("ev95percent" IS NULL OR isnan("ev95percent"))) / (SELECT n FROM n) <= 0.01)),
t8 AS (SELECT * FROM t7 WHERE NOT ("avg_distance" IS NULL OR isnan("avg_distance")) OR NOT ((SELECT count(*) FROM t7 WHERE ("avg_distance" IS NULL OR isnan("avg_distance"))) / (SELECT n FROM n) <= 0.01)),
t9 AS (SELECT * FROM t8 WHERE NOT ("avg_hr_distance" IS NULL OR isnan("avg_hr_distance")) OR NOT ((SELECT count(*) FROM t8 WHERE ("avg_hr_distance" IS NULL OR isnan("avg_hr_distance"))) / (SELECT n FROM n) <= 0.01)),
t10 AS (SELECT * FROM t9 WHERE NOT ("barrels" IS NULL) OR NOT ((SELECT count(*) FROM t9 WHERE ("barrels" IS NULL)) / (SELECT n FROM n) <= 0.01)),
t11 AS (SELECT * FROM t10 WHERE NOT ("brl_percent" IS NULL OR isnan("brl_percent")) OR NOT ((SELECT count(*) FROM t10 WHERE ("brl_percent" IS NULL OR isnan("brl_percent"))) / (SELECT n FROM n) <= 0.01)),
t12 AS (SELECT * FROM t11 WHERE NOT ("year" IS NULL) OR NOT ((SELECT count(*) FROM t11 WHERE ("year" IS NULL)) / (SELECT n FROM n) <= 0.01))
SELECT CAST("player_id" AS BIGINT) AS player_id, CAST(coalesce("attempts", 0) AS INTEGER) AS attempts, CAST(CASE WHEN ("avg_hit_angle" IS NULL OR isnan("avg_hit_angle")) THEN 0 ELSE "avg_hit_angle" END AS FLOAT) AS avg_hit_angle, CAST(CASE WHEN ("anglesweetspotpercent" IS NULL OR isnan("anglesweetspotpercent")) THEN 0 ELSE "anglesweetspotpercent" END AS FLOAT) AS anglesweetspotpercent, CAST(CASE WHEN ("max_hit_speed" IS NULL OR isnan("max_hit_speed")) THEN 0 ELSE "max_hit_speed" END AS FLOAT) AS max_hit_speed, CAST(CASE WHEN ("avg_hit_speed" IS NULL OR isnan("avg_hit_speed")) THEN 0 ELSE "avg_hit_speed" END AS FLOAT) AS avg_hit_speed, CAST(CASE WHEN ("ev95percent" IS NULL OR isnan("ev95percent")) THEN 0 ELSE "ev95percent" END AS FLOAT) AS ev95percent, CAST(CASE WHEN ("avg_distance" IS NULL OR isnan("avg_distance")) THEN 0 ELSE "avg_distance" END AS FLOAT) AS avg_distance, CAST(CASE WHEN ("avg_hr_distance" IS NULL OR isnan("avg_hr_distance")) THEN 0 ELSE "avg_hr_distance" END AS FLOAT) AS avg_hr_distance, CAST(coalesce("barrels", 0) AS INTEGER) AS barrels, CAST(CASE WHEN ("brl_percent" IS NULL OR isnan("brl_percent")) THEN 0 ELSE "brl_percent" END AS FLOAT) AS brl_percent, CAST(coalesce("year", 0) AS INTEGER) AS year, CAST(2023 AS INTEGER) AS season FROM t12
