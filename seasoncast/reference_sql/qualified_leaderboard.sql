-- Batting rows of 2023 with at least one plate appearance.
SELECT * FROM batting_season WHERE season = 2023 AND pa >= 1
