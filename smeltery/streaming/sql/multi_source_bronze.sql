SELECT 'feed' AS source, id, event_type, amount, event_ts, arrived_ts FROM event_feed
UNION ALL
SELECT 'topic', id, event_type, amount, event_ts, broker_ts FROM (${topic_events})
UNION ALL
SELECT 'file', id, event_type, amount, event_ts, landed_ts FROM (${landed_events})
