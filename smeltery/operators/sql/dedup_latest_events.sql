SELECT id, event_type, amount, event_ts, arrived_ts, count(*) OVER (PARTITION BY id) AS deliveries
FROM event_feed
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY arrived_ts DESC, event_ts DESC NULLS LAST, amount DESC NULLS LAST,
             event_type DESC NULLS LAST
) = 1
