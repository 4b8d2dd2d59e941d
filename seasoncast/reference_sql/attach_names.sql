-- Distinct pitcher ids with the names of the earliest register row with that key_mlbam.
WITH reg AS (
  SELECT key_mlbam, name_first, name_last FROM (
    SELECT *, row_number() OVER (PARTITION BY key_mlbam ORDER BY reg_order) AS rn
    FROM player_register WHERE key_mlbam IS NOT NULL) WHERE rn = 1)
SELECT p.player_id, r.name_first AS player_first, r.name_last AS player_last
FROM (SELECT DISTINCT pitcher AS player_id FROM pitches) p LEFT JOIN reg r ON p.player_id = r.key_mlbam
