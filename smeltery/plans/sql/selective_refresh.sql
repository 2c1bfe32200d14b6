SELECT step, table_name, row_count, covered_events
FROM (VALUES
    (1, 'raw_events', 'new'), (1, 'clean_events', 'old'), (1, 'events_summary', 'old'),
    (2, 'raw_events', 'new'), (2, 'clean_events', 'new'), (2, 'events_summary', 'old'),
    (3, 'raw_events', 'new'), (3, 'clean_events', 'new'), (3, 'events_summary', 'new')
) steps(step, table_name, state)
JOIN (${layer_sizes}) USING (table_name, state)
