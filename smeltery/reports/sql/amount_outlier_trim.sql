WITH RECURSIVE passes AS (
    SELECT event_type, count(*) AS row_count, list(amount) AS kept, 0 AS rounds
    FROM (${finite_feed})
    GROUP BY event_type
    UNION ALL
    SELECT event_type, row_count, survivors, rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation] AS survivors
        FROM (
            SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation
            FROM passes
            WHERE rounds < 10 AND list_min(kept) < list_max(kept)
        )
    )
    WHERE len(survivors) < len(kept)
)
SELECT event_type, row_count, len(kept) AS kept_count, rounds, list_avg(kept) AS kept_mean,
       list_max(kept) AS kept_max
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY event_type)
