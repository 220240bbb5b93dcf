SELECT topic, dt, count(*) AS messages,
    count(*) FILTER ((record ->> 'office') = '' OR (record ->> 'age') IS NULL) AS rule_breaking,
    count(DISTINCT event_id) FILTER (dt = first_dt) AS new_events
FROM (
    SELECT *, record ->> 'dt' AS dt, min(dt) OVER (PARTITION BY topic, event_id) AS first_dt
    FROM messages
    WHERE event_id IS NOT NULL
)
WHERE dt IS NOT NULL
GROUP BY ALL
