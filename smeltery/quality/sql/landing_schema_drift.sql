WITH names AS (
    SELECT object_key, landed_ts, doc, unnest(list_distinct(json_keys(doc))) AS field_name
    FROM (${landed_events})
)
SELECT field_name,
       CASE json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
       END AS json_kind,
       count(*) AS line_count, count(DISTINCT object_key) AS file_count,
       min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts,
       field_name IN ('id', 'event_type', 'amount', 'event_ts') AS is_declared
FROM names
GROUP BY field_name, json_kind
