SELECT object_key, is_marker, has_run AND object_key LIKE 'incoming/%' AS removed,
       CASE WHEN has_run THEN (SELECT count(*) FROM (${silver_feed})) END AS summarized_events
FROM (
    SELECT object_key, object_key LIKE 'incoming/%.json' AS is_marker,
           bool_or(object_key LIKE 'incoming/%.json') OVER () AS has_run
    FROM landing_files
)
