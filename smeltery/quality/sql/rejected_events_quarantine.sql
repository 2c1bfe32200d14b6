SELECT id, event_type, amount, event_ts, arrived_ts,
       CASE WHEN amount IS NULL THEN 'null_amount'
            WHEN amount = 0 THEN 'zero_amount'
            WHEN amount < 0 THEN 'negative_amount'
            WHEN event_type IS NULL THEN 'null_type'
       END AS reason
FROM event_feed
WHERE reason IS NOT NULL
