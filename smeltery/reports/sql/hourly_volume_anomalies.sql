WITH counts AS (
    SELECT epoch_us(arrived_ts) // 3600000000 AS slot, count(*) AS n FROM event_feed GROUP BY slot
),
hours AS (
    SELECT slot, coalesce(n, 0) AS row_count,
           median(coalesce(n, 0)) OVER (PARTITION BY slot % 168) AS usual_count
    FROM (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM counts)
    LEFT JOIN counts USING (slot)
)
SELECT to_timestamp(slot * 3600) AS hour_start, row_count, usual_count,
       CASE WHEN row_count > 2 * usual_count THEN 'high'
            WHEN row_count < usual_count / 2 THEN 'low'
            ELSE 'normal'
       END AS verdict
FROM hours
