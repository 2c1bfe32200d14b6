SELECT event_day, event_type, count(*) AS event_count, ${rounded_total} AS total_amount,
       bool_or(max(arrived_ts) >= ${cutoff}) OVER (PARTITION BY event_day) AS rewritten
FROM (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_day FROM (${silver_feed}))
GROUP BY event_day, event_type
