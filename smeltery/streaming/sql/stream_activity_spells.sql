WITH pauses AS (
    SELECT event_type, arrived_ts,
           epoch_us(arrived_ts)
               - epoch_us(lag(arrived_ts) OVER (PARTITION BY event_type ORDER BY arrived_ts))
               AS pause
    FROM event_feed
    WHERE event_type IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
                  OVER (PARTITION BY event_type ORDER BY arrived_ts) AS spell
    FROM pauses
)
SELECT event_type, min(arrived_ts) AS first_arrived_ts, max(arrived_ts) AS last_arrived_ts,
       count(*) AS row_count
FROM numbered
GROUP BY event_type, spell
