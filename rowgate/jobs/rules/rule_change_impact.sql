SELECT event_id, sender, if(rejected, 'newly_accepted', 'newly_rejected') AS effect,
    coalesce(failed_validations, proposed) AS failed_validations
FROM (
    SELECT *,
        if(name = '', [{'field': 'name', 'error': 'Field cannot be empty'}], [])
        || if(name IS NULL, [{'field': 'name', 'error': 'Field cannot be null'}], [])
        || if(office = '', [{'field': 'office', 'error': 'Field cannot be empty'}], [])
        || if(office IS NULL, [{'field': 'office', 'error': 'Field cannot be null'}], []) AS proposed
    FROM unique_events
)
WHERE rejected <> (proposed <> [])
