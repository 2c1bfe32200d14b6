SELECT event_type, event_day, CAST(round(revenue, 2) AS DOUBLE) AS day_amount,
       CAST(round(sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING), 2) AS DOUBLE)
           AS week_amount,
       CAST(round(sum(revenue) OVER by_day, 2) AS DOUBLE) AS running_amount
FROM (
    SELECT event_type, event_day, sum(CAST(amount AS DECIMAL(38, 9))) AS revenue
    FROM (${finite_feed})
    WHERE event_day IS NOT NULL
    GROUP BY event_type, event_day
)
WINDOW by_day AS (PARTITION BY event_type ORDER BY event_day)
