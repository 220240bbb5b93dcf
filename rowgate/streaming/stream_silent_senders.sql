SELECT sender, received_at AS last_seen_at,
    lead(received_at) OVER (PARTITION BY sender ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT sender, received_at FROM person_events)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 6 HOURS
