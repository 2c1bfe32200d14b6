SELECT event_day,
       CAST(row_number() OVER (PARTITION BY event_day ORDER BY total_amount DESC, event_type)
            AS INTEGER) AS place,
       event_type, total_amount,
       revenue / sum(revenue) OVER (PARTITION BY event_day) AS revenue_share
FROM (
    SELECT event_day, event_type, ${rounded_total} AS total_amount, sum(amount) AS revenue
    FROM (${finite_feed})
    WHERE event_day IS NOT NULL
    GROUP BY event_day, event_type
)
QUALIFY place <= 10
