-- Distinct values of every column of team_codes, as text.
SELECT DISTINCT 'teamID' AS "column", CAST("teamID" AS VARCHAR) AS value FROM team_codes
UNION
SELECT DISTINCT 'yearID' AS "column", CAST("yearID" AS VARCHAR) AS value FROM team_codes
UNION
SELECT DISTINCT 'lgID' AS "column", CAST("lgID" AS VARCHAR) AS value FROM team_codes
UNION
SELECT DISTINCT 'divID' AS "column", CAST("divID" AS VARCHAR) AS value FROM team_codes
UNION
SELECT DISTINCT 'franchID' AS "column", CAST("franchID" AS VARCHAR) AS value FROM team_codes
UNION
SELECT DISTINCT 'name' AS "column", CAST("name" AS VARCHAR) AS value FROM team_codes
UNION
SELECT DISTINCT 'teamIDBR' AS "column", CAST("teamIDBR" AS VARCHAR) AS value FROM team_codes
UNION
SELECT DISTINCT 'teamIDretro' AS "column", CAST("teamIDretro" AS VARCHAR) AS value FROM team_codes
