WITH revisions AS (
  SELECT DISTINCT *, (is_deleted, event_type, amount, event_ts) AS content FROM event_revisions),
turns AS (
  SELECT * FROM revisions
  QUALIFY is_deleted OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY revision_id))
SELECT id, revision_id AS from_revision, lead(revision_id) OVER in_order AS to_revision,
  changed_ts AS valid_from, lead(changed_ts) OVER in_order AS valid_to, event_type, amount, event_ts
FROM turns
WINDOW in_order AS (PARTITION BY id ORDER BY revision_id)
QUALIFY NOT is_deleted
