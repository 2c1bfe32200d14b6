SELECT event_day,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(*) - view_count - click_count - purchase_count AS other_count,
       ${rounded_total} AS purchase_amount,
       click_count / nullif(view_count, 0) AS click_rate,
       purchase_count / nullif(click_count, 0) AS purchase_rate
FROM (
    SELECT event_day, event_type, CASE WHEN event_type = 'purchase' THEN amount END AS amount
    FROM (${finite_feed})
    WHERE event_day IS NOT NULL
)
GROUP BY event_day
