SELECT to_timestamp(epoch_us(arrived_ts) // 3600000000 * 3600) AS hour_start,
       count(*) AS row_count,
       count(*) - count(event_type) FILTER (amount > 0) AS junk_rows,
       CASE WHEN 5 * junk_rows > row_count THEN 'held' ELSE 'published' END AS status,
       CASE WHEN status = 'held' THEN 0 ELSE row_count - junk_rows END AS published_rows
FROM event_feed
GROUP BY hour_start
