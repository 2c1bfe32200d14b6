-- A day gets one file as long as it has no more than five million rows.
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_day, count(*) AS row_count,
       count(DISTINCT object_key) AS source_files, min(id) AS min_id, max(id) AS max_id,
       CAST(1 AS BIGINT) AS data_files
FROM (${landed_events})
GROUP BY event_day
