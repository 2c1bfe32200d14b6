WITH dated AS (SELECT *, CAST(timezone('UTC', changed_ts) AS DATE) AS changed FROM event_revisions),
states AS (
    SELECT as_of_day, event_type, amount, is_deleted
    FROM (SELECT DISTINCT changed AS as_of_day FROM dated) JOIN dated ON changed <= as_of_day
    QUALIFY row_number() OVER (PARTITION BY as_of_day, id ORDER BY revision_id DESC) = 1
)
SELECT as_of_day, event_type, count(*) AS event_count, ${rounded_total} AS total_amount
FROM states
WHERE NOT is_deleted AND amount > 0 AND isfinite(amount) AND event_type IS NOT NULL
GROUP BY as_of_day, event_type
