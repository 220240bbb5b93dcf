WITH RECURSIVE persons AS (
    SELECT person_id, manager_id,
        CASE
            WHEN rejected THEN 'blocked'
            WHEN manager_id IS NULL THEN 'loadable'
            WHEN NOT EXISTS (SELECT 1 FROM person_events m WHERE m.person_id = e.manager_id)
                THEN 'orphan'
        END AS stop_reason
    FROM unique_events e
    WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY received_at DESC, event_id DESC) = 1
),
walks AS (
    SELECT person_id, stop_reason AS status, person_id AS stop_person_id, 0 AS hops
    FROM persons
    WHERE stop_reason IS NOT NULL
    UNION ALL
    SELECT p.person_id, status, stop_person_id, hops + 1
    FROM walks JOIN persons p ON p.manager_id = walks.person_id AND p.stop_reason IS NULL
)
SELECT person_id, coalesce(status, 'loop') AS status, stop_person_id, hops
FROM persons LEFT JOIN walks USING (person_id)
