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
