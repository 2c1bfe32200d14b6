SELECT event_type, count(*) AS "count" FROM event_feed GROUP BY event_type
