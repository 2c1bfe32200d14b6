-- The event columns of the JSON object `doc`; a mistyped field is null.
CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
     THEN TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) END AS id,
CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR'
     THEN json_extract_string(doc, '$.event_type') END AS event_type,
CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN TRY_CAST(json_extract_string(doc, '$.amount') AS DOUBLE) END AS amount,
CASE WHEN regexp_full_match(json_extract_string(doc, '$.event_ts'),
                            '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
     THEN TRY_CAST(json_extract_string(doc, '$.event_ts') AS TIMESTAMPTZ) END AS event_ts
