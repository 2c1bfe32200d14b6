SELECT id, event_type, amount, event_ts FROM event_feed WHERE amount > 0
