SELECT id, event_type, amount, event_ts, revision_id FROM (${newest_revisions}) WHERE NOT is_deleted
UNION ALL
SELECT id, event_type, amount, event_ts, NULL FROM event_feed ANTI JOIN event_revisions USING (id)
