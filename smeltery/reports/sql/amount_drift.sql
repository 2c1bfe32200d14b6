WITH counts AS (
    SELECT event_type, amount, count(*) FILTER (arrived_ts < ${cutoff}) AS earlier,
           count(*) - earlier AS later
    FROM (${finite_feed})
    GROUP BY event_type, amount
),
gaps AS (
    SELECT *, sum(earlier) OVER (whole ORDER BY amount) / nullif(sum(earlier) OVER whole, 0)
            - sum(later) OVER (whole ORDER BY amount) / nullif(sum(later) OVER whole, 0) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY event_type)
)
SELECT event_type, CAST(sum(earlier) AS BIGINT) AS old_count,
       CAST(sum(later) AS BIGINT) AS new_count, max(abs(gap)) AS distance
FROM gaps
GROUP BY event_type
