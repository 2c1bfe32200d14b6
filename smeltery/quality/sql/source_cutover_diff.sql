WITH feed AS (
    SELECT id, min(arrived_ts) AS seen,
           list_sort(list(DISTINCT (event_type, amount, event_ts))) AS v
    FROM event_feed WHERE id IS NOT NULL GROUP BY id
),
topic AS (
    SELECT id, min(broker_ts) AS seen,
           list_sort(list(DISTINCT (event_type, amount, event_ts))) AS v
    FROM (${topic_events}) WHERE id IS NOT NULL GROUP BY id
)
SELECT CAST(timezone('UTC', least(feed.seen, topic.seen)) AS DATE) AS first_day,
       CASE WHEN topic.id IS NULL THEN 'feed_only'
            WHEN feed.id IS NULL THEN 'topic_only'
            WHEN feed.v IS NOT DISTINCT FROM topic.v THEN 'same'
            ELSE 'differs'
       END AS status,
       count(*) AS id_count
FROM feed FULL JOIN topic ON feed.id = topic.id
GROUP BY ALL
