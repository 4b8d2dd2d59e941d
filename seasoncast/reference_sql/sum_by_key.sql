-- Per idfg, sums of numeric columns over present values, 0 when all are missing.
SELECT idfg, CAST(coalesce(sum("age"), 0) AS BIGINT) AS age, CAST(coalesce(sum("g"), 0) AS BIGINT) AS g, CAST(coalesce(sum("pa"), 0) AS BIGINT) AS pa, CAST(coalesce(sum("hr"), 0) AS BIGINT) AS hr, CAST(coalesce(sum("sb"), 0) AS BIGINT) AS sb, CAST(coalesce(sum(CASE WHEN isnan("bb_pct") THEN NULL ELSE "bb_pct" END), 0) AS DOUBLE) AS bb_pct, CAST(coalesce(sum(CASE WHEN isnan("k_pct") THEN NULL ELSE "k_pct" END), 0) AS DOUBLE) AS k_pct, CAST(coalesce(sum(CASE WHEN isnan("avg") THEN NULL ELSE "avg" END), 0) AS DOUBLE) AS avg, CAST(coalesce(sum(CASE WHEN isnan("woba") THEN NULL ELSE "woba" END), 0) AS DOUBLE) AS woba, CAST(coalesce(sum("wrc_plus"), 0) AS BIGINT) AS wrc_plus, CAST(coalesce(sum(CASE WHEN isnan("minus_wpa") THEN NULL ELSE "minus_wpa" END), 0) AS DOUBLE) AS minus_wpa, CAST(coalesce(sum(CASE WHEN isnan("pace_pi") THEN NULL ELSE "pace_pi" END), 0) AS DOUBLE) AS pace_pi, CAST(coalesce(sum(CASE WHEN isnan("ev") THEN NULL ELSE "ev" END), 0) AS DOUBLE) AS ev, CAST(coalesce(sum(CASE WHEN isnan("barrel_pct") THEN NULL ELSE "barrel_pct" END), 0) AS DOUBLE) AS barrel_pct, CAST(coalesce(sum(CASE WHEN isnan("war") THEN NULL ELSE "war" END), 0) AS DOUBLE) AS war FROM batting_season WHERE idfg IS NOT NULL GROUP BY idfg
