-- Home runs, walks and players per season and franchise, a team being known by any of its codes.
WITH codes AS (
  SELECT yearID, franchID, lower(unnest([teamID, franchID, teamIDBR, teamIDretro])) AS code FROM team_codes),
franchises AS (SELECT yearID, code, min(franchID) AS franchise FROM codes WHERE code IS NOT NULL GROUP BY ALL)
SELECT b.season, f.franchise, CAST(coalesce(sum(b.hr), 0) AS BIGINT) AS home_runs,
  coalesce(sum(CASE WHEN isnan(b.pa * b.bb_pct) THEN 0 ELSE b.pa * b.bb_pct END), 0) AS walks,
  count(DISTINCT b.idfg) AS players
FROM batting_season b LEFT JOIN franchises f ON f.yearID = b.season AND f.code = lower(b.team)
GROUP BY b.season, f.franchise
