SELECT event_type, folded, row_count,
       first_value(event_type) OVER (PARTITION BY folded ORDER BY row_count DESC, event_type)
           AS preferred
FROM (
    SELECT event_type, count(*) AS row_count,
           translate(regexp_replace(event_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM event_feed
    WHERE event_type IS NOT NULL
    GROUP BY event_type
)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
