-- Gold of the whole feed.
SELECT event_type, count(*) AS event_count, ${rounded_total} AS total_amount
FROM (${silver_feed})
GROUP BY event_type
