SELECT event_id, if(name IS NULL OR age IS NULL, 'still_rejected', 'recovered') AS outcome,
    nullif(
        if(name IS NULL, [{'field': 'name', 'error': 'Field cannot be null'}], [])
        || if(age IS NULL, [{'field': 'age', 'error': 'Field cannot be null'}], []), []
    ) AS failed_validations
FROM checked_events
WHERE rejected
