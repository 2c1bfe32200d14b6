SELECT 'raw_events' AS view_name, event_type, 'Raw events' AS view_comment, count(*) AS event_count
FROM event_feed GROUP BY event_type
UNION ALL
SELECT 'clean_events', event_type, 'Events with obvious junk removed', count(*)
FROM (${silver_feed}) GROUP BY event_type
UNION ALL
SELECT 'events_summary', event_type, 'Revenue and volume by event type', event_count
FROM (${feed_summary})
