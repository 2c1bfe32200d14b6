WITH taken AS (
  SELECT *, CASE WHEN arrived_ts < ${cutoff} THEN 1
    WHEN arrived_ts < TIMESTAMPTZ '2025-04-06 23:00:00+00' THEN 2 ELSE 4 END AS taken_by
  FROM event_feed)
SELECT run_no, event_type, count(*) AS event_count, ${rounded_total} AS total_amount,
  count(*) FILTER (taken_by = run_no) AS new_events,
  (SELECT count(*) FROM taken WHERE taken_by = run_no) AS bronze_rows_read
FROM taken JOIN (VALUES (1), (2), (3), (4)) runs(run_no) ON taken_by <= run_no
WHERE amount > 0 AND event_type IS NOT NULL
GROUP BY run_no, event_type
