-- Batted balls on the grid speed 40, 60, ..., 120 by angle -90, -60, ..., 90 (last cells closed).
WITH b AS (
  SELECT CASE WHEN launch_speed >= 40 AND launch_speed <= 120
              THEN CAST(launch_speed >= 60 AS INTEGER) + CAST(launch_speed >= 80 AS INTEGER)
                   + CAST(launch_speed >= 100 AS INTEGER) END AS speed_bin,
         CASE WHEN launch_angle >= -90 AND launch_angle <= 90
              THEN CAST(launch_angle >= -60 AS INTEGER) + CAST(launch_angle >= -30 AS INTEGER)
                   + CAST(launch_angle >= 0 AS INTEGER) + CAST(launch_angle >= 30 AS INTEGER)
                   + CAST(launch_angle >= 60 AS INTEGER) END AS angle_bin
  FROM pitches WHERE launch_speed IS NOT NULL AND launch_angle IS NOT NULL),
grid AS (SELECT CAST(s.range AS INTEGER) AS speed_bin, CAST(a.range AS INTEGER) AS angle_bin FROM range(4) s, range(6) a)
SELECT g.speed_bin, g.angle_bin, count(b.speed_bin) AS count
FROM grid g LEFT JOIN b ON g.speed_bin = b.speed_bin AND g.angle_bin = b.angle_bin
GROUP BY g.speed_bin, g.angle_bin
