WITH gaps AS (
    SELECT *,
        received_at - lag(received_at) OVER (PARTITION BY person_id ORDER BY received_at) AS gap
    FROM unique_events
    WHERE rejected AND person_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTES)
            OVER (PARTITION BY person_id ORDER BY received_at) AS burst_no
    FROM gaps
)
SELECT person_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS events,
    count(DISTINCT sender) AS senders
FROM numbered
GROUP BY person_id, burst_no
HAVING count(*) >= 3
