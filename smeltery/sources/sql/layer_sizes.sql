-- Each layer's size when built from the feed before the cutoff ('old') or from all of it ('new').
WITH sizes AS (
    SELECT state, count(arrived_ts) AS bronze, count(event_type) FILTER (amount > 0) AS silver,
           count(DISTINCT event_type) FILTER (amount > 0) AS gold
    FROM (VALUES ('old'), ('new')) states(state)
    LEFT JOIN event_feed ON state = 'new' OR arrived_ts < ${cutoff}
    GROUP BY state
)
SELECT state, 'raw_events' AS table_name, bronze AS row_count, bronze AS covered_events FROM sizes
UNION ALL SELECT state, 'clean_events', silver, silver FROM sizes
UNION ALL SELECT state, 'events_summary', gold, silver FROM sizes
