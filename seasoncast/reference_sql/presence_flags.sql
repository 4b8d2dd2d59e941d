-- Base-runner occupancy flags per pitch.
SELECT game_pk, at_bat_number, pitch_number,
       CAST(on_1b IS NOT NULL AS INTEGER) AS on_1b,
       CAST(on_2b IS NOT NULL AS INTEGER) AS on_2b,
       CAST(on_3b IS NOT NULL AS INTEGER) AS on_3b
FROM pitches
