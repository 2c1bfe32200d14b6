SELECT to_timestamp(epoch_us(event_ts) // 3600000000 * 3600) AS hour_start, event_type,
       count(*) AS event_count, ${rounded_total} AS total_amount
FROM (${silver_feed})
WHERE abs(epoch_us(event_ts) - epoch_us(arrived_ts)) <= 7200000000
GROUP BY hour_start, event_type
