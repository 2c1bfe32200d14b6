-- The clean feed rows with a finite amount, with the UTC date of their event time.
SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_day
FROM event_feed
WHERE amount > 0 AND isfinite(amount) AND event_type IS NOT NULL
