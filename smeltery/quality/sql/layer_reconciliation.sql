SELECT event_type, count(*) AS bronze_rows,
       count(*) FILTER (amount IS NULL OR amount <= 0) AS dropped_for_amount,
       count(*) FILTER (amount > 0 AND event_type IS NULL) AS dropped_for_type,
       count(event_type) FILTER (amount > 0) AS silver_rows,
       silver_rows AS gold_count,
       silver_rows - count(DISTINCT (id, amount, event_ts))
           FILTER (amount > 0 AND event_type IS NOT NULL) AS repeated_rows
FROM event_feed
GROUP BY event_type
