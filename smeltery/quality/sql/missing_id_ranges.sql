SELECT previous + 1 AS first_missing, id - 1 AS last_missing, id - previous - 1 AS missing_count
FROM (
    SELECT id, lag(id) OVER (ORDER BY id) AS previous
    FROM (SELECT DISTINCT id FROM event_feed WHERE id IS NOT NULL)
)
WHERE previous + 1 < id
