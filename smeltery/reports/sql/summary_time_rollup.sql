SELECT CASE grouping(hour_start, day_start, event_type)
            WHEN 2 THEN 'hour_type' WHEN 4 THEN 'day_type' WHEN 5 THEN 'day' WHEN 6 THEN 'type'
            ELSE 'total'
       END AS grain,
       timezone('UTC', coalesce(hour_start, day_start)) AS period_start, event_type,
       count(*) AS event_count, ${rounded_total} AS total_amount
FROM (
    SELECT *, date_trunc('hour', timezone('UTC', event_ts)) AS hour_start,
           CAST(event_day AS TIMESTAMP) AS day_start
    FROM (${finite_feed})
)
GROUP BY GROUPING SETS (
    (hour_start, event_type), (day_start, event_type), (day_start), (event_type), ()
)
HAVING count(*) > 0
