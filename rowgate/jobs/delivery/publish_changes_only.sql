SELECT event_id, person_id, if(is_first, [], differing) AS changed_fields
FROM (
    SELECT *,
        person_id IS NULL OR row_number() OVER timeline = 1 AS is_first,
        if(op IS DISTINCT FROM lag(op) OVER timeline, ['op'], [])
        || if(name IS DISTINCT FROM lag(name) OVER timeline, ['name'], [])
        || if(age IS DISTINCT FROM lag(age) OVER timeline, ['age'], [])
        || if(office IS DISTINCT FROM lag(office) OVER timeline, ['office'], []) AS differing
    FROM unique_events
    WHERE NOT rejected
    WINDOW timeline AS (PARTITION BY person_id ORDER BY received_at, event_id)
)
WHERE is_first OR differing <> []
