-- Pitches, mean speed and share in the strike zone in April and August.
SELECT year(game_date) AS season, pitcher, pitch_type,
  count(*) FILTER (month(game_date) = 4) AS early_pitches, count(*) FILTER (month(game_date) = 8) AS late_pitches,
  avg(release_speed) FILTER (month(game_date) = 4 AND NOT isnan(release_speed)) AS early_speed,
  avg(release_speed) FILTER (month(game_date) = 8 AND NOT isnan(release_speed)) AS late_speed,
  avg(CASE WHEN zone BETWEEN 1 AND 9 THEN 1 ELSE 0 END) FILTER (month(game_date) = 4 AND zone IS NOT NULL) AS early_in_zone,
  avg(CASE WHEN zone BETWEEN 1 AND 9 THEN 1 ELSE 0 END) FILTER (month(game_date) = 8 AND zone IS NOT NULL) AS late_in_zone
FROM pitches WHERE month(game_date) IN (4, 8) AND pitch_type IS NOT NULL
GROUP BY ALL
