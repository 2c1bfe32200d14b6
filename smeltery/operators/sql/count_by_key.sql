SELECT CAST(timezone('UTC', arrived_ts) AS DATE) AS arrival_day, event_type, count(*) AS "count"
FROM event_feed
GROUP BY ALL
