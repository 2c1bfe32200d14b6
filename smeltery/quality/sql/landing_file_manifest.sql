WITH counts AS (
    SELECT object_key, count(*) AS lines, count(${json_object}) AS objects
    FROM (${file_lines})
    GROUP BY object_key
)
SELECT object_key, object_key LIKE 'incoming/%.json' AS is_loadable, strlen(body) AS size_bytes,
       coalesce(lines, 0) AS line_count, coalesce(lines - objects, 0) AS broken_lines,
       CASE WHEN body <> '' THEN nullif(
           first_value(object_key) OVER (PARTITION BY body ORDER BY landed_ts, object_key),
           object_key
       ) END AS duplicate_of
FROM landing_files LEFT JOIN counts USING (object_key)
