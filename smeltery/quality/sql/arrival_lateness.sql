SELECT arrival_day, undated_rows, early_rows, n AS timed_rows,
       lags[(n + 1) // 2] AS median_lag_us, lags[(99 * n + 99) // 100] AS p99_lag_us,
       lags[n] AS max_lag_us
FROM (
    SELECT CAST(timezone('UTC', arrived_ts) AS DATE) AS arrival_day,
           count(*) FILTER (lag IS NULL) AS undated_rows, count(*) FILTER (lag < 0) AS early_rows,
           count(*) FILTER (lag >= 0) AS n, list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM (SELECT arrived_ts, epoch_us(arrived_ts) - epoch_us(event_ts) AS lag FROM event_feed)
    GROUP BY arrival_day
)
