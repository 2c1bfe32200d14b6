-- The feed rows that silver keeps.
SELECT * FROM event_feed WHERE amount > 0 AND event_type IS NOT NULL
