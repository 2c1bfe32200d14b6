WITH aged AS (
  SELECT *, coalesce(event_ts, arrived_ts) < TIMESTAMPTZ '2025-03-24 00:00:00+00' AS is_expired
  FROM event_feed),
layers AS (
  SELECT event_type, count(*) FILTER (NOT is_expired) AS bronze_rows,
    count(*) FILTER (NOT is_expired AND amount > 0 AND event_type IS NOT NULL) AS silver_rows,
    count(*) FILTER (is_expired) AS expired_rows
  FROM aged
  GROUP BY event_type)
SELECT * FROM layers LEFT JOIN (${feed_summary}) USING (event_type)
