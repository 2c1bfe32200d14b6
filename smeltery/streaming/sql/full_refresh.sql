SELECT event_type, bronze_count, event_count, total_amount
FROM (SELECT event_type, count(*) AS bronze_count FROM event_feed GROUP BY event_type)
LEFT JOIN (${feed_summary}) USING (event_type)
