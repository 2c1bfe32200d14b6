SELECT event_type,
       CASE WHEN landed_ts >= ${cutoff} AND json_type(doc, '$.channel') = 'VARCHAR'
            THEN json_extract_string(doc, '$.channel') END AS channel,
       count(*) AS event_count, ${rounded_total} AS total_amount
FROM (${landed_events})
WHERE amount > 0 AND event_type IS NOT NULL
GROUP BY event_type, channel
