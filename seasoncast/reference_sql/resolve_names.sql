-- Distinct spin-table names mapped to tracking ids by exact (last, first) register match, earliest row first.
WITH names AS (
  SELECT name,
         regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS name_last,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS name_first
  FROM (SELECT DISTINCT last_name_first_name AS name, string_split(last_name_first_name, ',') AS parts FROM active_spin)),
reg AS (
  SELECT name_last, name_first, key_mlbam FROM (
    SELECT *, row_number() OVER (PARTITION BY name_last, name_first ORDER BY reg_order) AS rn
    FROM player_register WHERE name_last IS NOT NULL AND name_first IS NOT NULL) WHERE rn = 1)
SELECT n.name, n.name_last, n.name_first, CAST(r.key_mlbam AS BIGINT) AS player_id
FROM names n LEFT JOIN reg r ON n.name_last = r.name_last AND n.name_first = r.name_first
