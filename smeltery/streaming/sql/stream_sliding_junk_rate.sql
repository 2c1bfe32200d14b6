SELECT to_timestamp((epoch_us(broker_ts) // 900000000 - quarters_back) * 900) AS window_start,
       record_key, count(*) AS record_count,
       count(*) - count(event_type) FILTER (amount > 0) AS junk_count,
       junk_count / record_count AS junk_share
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM (${topic_events}))
GROUP BY window_start, record_key
