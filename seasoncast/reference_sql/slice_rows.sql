-- Players active in 2024 at positions 0 to 4 and 115 of the register's order.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY reg_order, key_person) - 1 AS position, *
  FROM player_register WHERE mlb_played_first <= 2024 AND mlb_played_last >= 2024)
WHERE position < 5 OR position = 115
