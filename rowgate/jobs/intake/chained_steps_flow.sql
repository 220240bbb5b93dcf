SELECT event_id,
    CASE WHEN rejected THEN 'stamped' WHEN later = [] THEN 'second_ok' ELSE 'second_ko' END AS dataset,
    coalesce(failed_validations, nullif(later, [])) AS failed_validations,
    if(rejected, TIMESTAMP '2025-04-01 00:00:00', NULL) AS dt
FROM (
    SELECT *,
        if(name = '', [{'field': 'name', 'error': 'Field cannot be empty'}], [])
        || if(name IS NULL, [{'field': 'name', 'error': 'Field cannot be null'}], [])
        || if(email IS NULL, [{'field': 'email', 'error': 'Field cannot be null'}], []) AS later
    FROM checked_events
)
