SELECT id, event_type, amount, event_ts FROM event_feed WHERE event_type IS NOT NULL
