-- Distinct pitch dates as nanoseconds since the epoch.
SELECT DISTINCT game_date, epoch_ns(game_date) AS nanos FROM pitches
