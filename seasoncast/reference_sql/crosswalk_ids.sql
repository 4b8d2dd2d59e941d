-- Distinct batting idfg mapped to the tracking id of the earliest register row with that key_fangraphs.
WITH reg AS (
  SELECT key_fangraphs, key_mlbam FROM (
    SELECT *, row_number() OVER (PARTITION BY key_fangraphs ORDER BY reg_order) AS rn
    FROM player_register WHERE key_fangraphs IS NOT NULL) WHERE rn = 1)
SELECT b.idfg, CAST(r.key_mlbam AS BIGINT) AS player_id
FROM (SELECT DISTINCT idfg FROM batting_season) b LEFT JOIN reg r ON b.idfg = r.key_fangraphs
