-- The 2023 regular-season pitches of the pitcher who threw the most of them (smaller id on a tie).
WITH w AS (SELECT * FROM pitches WHERE game_date >= TIMESTAMP '2023-04-01' AND game_date < TIMESTAMP '2023-10-01'),
top AS (SELECT pitcher FROM w GROUP BY pitcher ORDER BY count(*) DESC, pitcher LIMIT 1)
SELECT w.* FROM w WHERE pitcher = (SELECT pitcher FROM top)
