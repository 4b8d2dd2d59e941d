-- Plate appearances and home runs per season and batter, as listed and as the latest deliveries of the pitches show them.
WITH latest AS (
  SELECT year(game_date) AS season, batter, events, game_pk, at_bat_number FROM pitches
  WHERE month(game_date) BETWEEN 4 AND 9 AND year(game_date) BETWEEN 2022 AND 2024
    AND (game_pk, at_bat_number, pitch_number, loaded_at) IN (
      SELECT (game_pk, at_bat_number, pitch_number, max(loaded_at)) FROM pitches GROUP BY game_pk, at_bat_number, pitch_number)),
counted AS (
  SELECT season, batter,
    count(DISTINCT (game_pk, at_bat_number)) FILTER (events IS NOT NULL AND events <> 'truncated_pa') AS pa,
    count(DISTINCT (game_pk, at_bat_number)) FILTER (events = 'home_run') AS hr
  FROM latest GROUP BY season, batter),
ids AS (
  SELECT key_fangraphs AS idfg, CAST(arg_min(coalesce(key_mlbam, -1), reg_order) AS BIGINT) AS id
  FROM player_register WHERE key_fangraphs IS NOT NULL GROUP BY key_fangraphs),
listed AS (
  SELECT b.season, b.idfg, nullif(ids.id, -1) AS player_id, b.pa, b.hr
  FROM batting_season b LEFT JOIN ids USING (idfg) WHERE b.season BETWEEN 2022 AND 2024),
compared AS (
  SELECT l.season, l.idfg, l.player_id, l.pa AS pa_listed, CASE WHEN l.player_id IS NOT NULL THEN coalesce(c.pa, 0) END AS pa_counted,
    l.hr AS hr_listed, CASE WHEN l.player_id IS NOT NULL THEN coalesce(c.hr, 0) END AS hr_counted
  FROM listed l LEFT JOIN counted c ON c.season = l.season AND c.batter = l.player_id
  UNION ALL
  SELECT season, NULL, batter, NULL, pa, NULL, hr FROM counted c
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.season = c.season AND l.player_id = c.batter))
SELECT *, coalesce(pa_listed = pa_counted AND hr_listed = hr_counted, false) AS agrees FROM compared
