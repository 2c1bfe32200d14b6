SELECT partition_id, record_offset, t.id, count(f.id) AS feed_rows,
       min(arrived_ts) AS first_arrived_ts
FROM (${topic_events}) t
LEFT JOIN event_feed f
    ON f.id = t.id AND abs(epoch_us(arrived_ts) - epoch_us(broker_ts)) <= 3600000000
WHERE t.id IS NOT NULL
GROUP BY ALL
