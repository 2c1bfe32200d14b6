SELECT id, event_type, amount, event_ts FROM (${silver_feed})
