-- Pitches thrown on days from 2023-04-01 through 2023-09-30.
SELECT * FROM pitches WHERE game_date >= TIMESTAMP '2023-04-01' AND game_date < TIMESTAMP '2023-10-01'
