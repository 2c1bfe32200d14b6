SELECT 'id' AS column_name, count(*) AS row_count,
       count(*) - count(id) AS null_count,
       count(DISTINCT id) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(id) AS n FROM event_feed GROUP BY id)) AS top_count
FROM event_feed
UNION ALL
SELECT 'event_type' AS column_name, count(*) AS row_count,
       count(*) - count(event_type) AS null_count,
       count(DISTINCT event_type) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(event_type) AS n FROM event_feed GROUP BY event_type)) AS top_count
FROM event_feed
UNION ALL
SELECT 'amount' AS column_name, count(*) AS row_count,
       count(*) - count(amount) AS null_count,
       count(DISTINCT amount) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(amount) AS n FROM event_feed GROUP BY amount)) AS top_count
FROM event_feed
UNION ALL
SELECT 'event_ts' AS column_name, count(*) AS row_count,
       count(*) - count(event_ts) AS null_count,
       count(DISTINCT event_ts) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(event_ts) AS n FROM event_feed GROUP BY event_ts)) AS top_count
FROM event_feed
UNION ALL
SELECT 'arrived_ts' AS column_name, count(*) AS row_count,
       count(*) - count(arrived_ts) AS null_count,
       count(DISTINCT arrived_ts) AS distinct_count,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count(arrived_ts) AS n FROM event_feed GROUP BY arrived_ts)) AS top_count
FROM event_feed
