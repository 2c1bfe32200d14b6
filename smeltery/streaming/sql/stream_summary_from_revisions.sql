SELECT event_type, count(*) AS event_count, ${rounded_total} AS total_amount
FROM (${newest_revisions})
WHERE NOT is_deleted AND amount > 0 AND isfinite(amount) AND event_type IS NOT NULL
GROUP BY event_type
