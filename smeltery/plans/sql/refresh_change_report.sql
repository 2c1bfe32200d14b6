WITH early AS (
    SELECT * FROM event_revisions
    WHERE arrived_ts < ${cutoff}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision_id DESC) = 1
),
o AS (SELECT * FROM early WHERE NOT is_deleted AND amount > 0 AND event_type IS NOT NULL),
n AS (
    SELECT * FROM (${newest_revisions})
    WHERE NOT is_deleted AND amount > 0 AND event_type IS NOT NULL
)
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.event_type AS old_type, o.amount AS old_amount, o.event_ts AS old_ts,
       n.event_type AS new_type, n.amount AS new_amount, n.event_ts AS new_ts
FROM o FULL JOIN n ON o.id = n.id
WHERE o.event_type IS DISTINCT FROM n.event_type
   OR o.amount IS DISTINCT FROM n.amount
   OR o.event_ts IS DISTINCT FROM n.event_ts
