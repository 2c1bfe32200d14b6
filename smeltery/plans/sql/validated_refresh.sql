SELECT table_name, input_names, column_names, row_count
FROM (VALUES
    ('raw_events', 'event_source', 'id, event_type, amount, event_ts'),
    ('clean_events', 'raw_events', 'id, event_type, amount, event_ts'),
    ('events_summary', 'clean_events', 'event_type, event_count, total_amount')
) views(table_name, input_names, column_names)
JOIN (${layer_sizes}) USING (table_name)
WHERE state = 'new'
