WITH offsets AS (
    SELECT partition_id, record_offset, count(*) AS copies,
           record_offset - 1
               - lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) AS gap
    FROM topic_records
    GROUP BY partition_id, record_offset
)
SELECT partition_id, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) AS record_count, CAST(sum(copies - 1) AS BIGINT) AS replayed_rows,
       count(*) FILTER (gap > 0) AS gap_count,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_offsets,
       coalesce(max(gap), 0) AS longest_gap
FROM offsets
GROUP BY partition_id
