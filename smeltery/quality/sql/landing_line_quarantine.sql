SELECT object_key, line_no,
       CASE WHEN doc IS NULL THEN 'not_object'
            WHEN json_type(doc, '$.id') <> 'NULL' AND id IS NULL THEN 'id'
            WHEN json_type(doc, '$.event_type') <> 'NULL' AND event_type IS NULL THEN 'event_type'
            WHEN json_type(doc, '$.amount') <> 'NULL' AND amount IS NULL THEN 'amount'
            WHEN json_type(doc, '$.event_ts') <> 'NULL' AND event_ts IS NULL THEN 'event_ts'
       END AS reason,
       text AS raw_line
FROM (${landed_events})
WHERE reason IS NOT NULL
