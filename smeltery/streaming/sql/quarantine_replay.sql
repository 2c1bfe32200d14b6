WITH records AS (
  SELECT event_type, amount AS plain_amount, json_extract_string(doc, '$.amount') AS written,
    doc IS NOT NULL
      AND coalesce(json_type(doc, '$.amount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS was_sound,
    NOT was_sound AND coalesce(regexp_full_match(written, '-?[0-9]+(\.[0-9]+)?'), false) AS is_recovered
  FROM (${topic_events})),
counted AS (
  SELECT *, CASE WHEN is_recovered THEN written::DOUBLE ELSE plain_amount END AS read_amount,
    CASE WHEN read_amount > 0 AND event_type IS NOT NULL THEN read_amount END AS amount
  FROM records)
SELECT event_type, count(*) FILTER (is_recovered) AS recovered_records,
  count(*) FILTER (NOT was_sound AND NOT is_recovered) AS held_records,
  count(amount) AS event_count, ${rounded_total} AS total_amount
FROM counted
GROUP BY event_type
