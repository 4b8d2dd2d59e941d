-- Register persons whose first-to-last playing span contains 2023.
SELECT * FROM player_register WHERE mlb_played_first <= 2023 AND mlb_played_last >= 2023
