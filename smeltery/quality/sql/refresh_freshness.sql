WITH runs AS (
    SELECT started_ts, min(min(finished_ts)) OVER (ORDER BY started_ts DESC) AS published_ts
    FROM refresh_runs
    WHERE job_name = 'hourly' AND outcome = 'success' AND finished_ts IS NOT NULL
    GROUP BY started_ts
)
SELECT to_timestamp(epoch_us(arrived_ts) // 3600000000 * 3600) AS hour_start,
       count(*) AS row_count, count(*) - count(published_ts) AS unpublished_rows,
       avg(epoch_us(published_ts) - epoch_us(arrived_ts)) / 1e6 AS mean_wait_s,
       max(epoch_us(published_ts) - epoch_us(arrived_ts)) / 1e6 AS max_wait_s
FROM event_feed ASOF LEFT JOIN runs ON arrived_ts <= started_ts
GROUP BY hour_start
