-- teamIDBR replaced by its 0-based rank among the sorted distinct values; NULL stays NULL.
WITH lv AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT teamIDBR AS v FROM team_codes WHERE teamIDBR IS NOT NULL))
SELECT t.teamID, t.yearID, lv.code FROM team_codes t LEFT JOIN lv ON t.teamIDBR = lv.v
