SELECT 'missing_table' AS attempt, event_type, 'rejected' AS outcome,
       'absent_upstream' AS unresolved, event_count, total_amount
FROM (${early_summary})
UNION ALL
SELECT 'missing_column', event_type, 'rejected', 'absent_amount', event_count, total_amount
FROM (${early_summary})
UNION ALL
SELECT 'valid', event_type, 'refreshed', NULL, event_count, total_amount
FROM (${feed_summary})
