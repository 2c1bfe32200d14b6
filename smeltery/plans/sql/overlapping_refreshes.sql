SELECT table_name, row_count, covered_events, CAST(0 AS BIGINT) AS incomplete_reads
FROM (${layer_sizes})
WHERE state = 'new'
