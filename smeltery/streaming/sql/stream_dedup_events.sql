SELECT DISTINCT id, event_type, amount, event_ts FROM (${silver_feed}) WHERE id IS NOT NULL
UNION ALL
SELECT id, event_type, amount, event_ts FROM (${silver_feed}) WHERE id IS NULL
