-- Gold of the feed rows that arrived before the cutoff.
SELECT event_type, count(*) AS event_count, ${rounded_total} AS total_amount
FROM (${silver_feed})
WHERE arrived_ts < ${cutoff}
GROUP BY event_type
