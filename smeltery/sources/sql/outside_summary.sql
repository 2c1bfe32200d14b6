-- Gold of the other system's events.
SELECT event_type, count(*) AS event_count, ${rounded_total} AS total_amount
FROM (SELECT event_type, value AS amount FROM events)
WHERE amount > 0 AND event_type IS NOT NULL
GROUP BY event_type
