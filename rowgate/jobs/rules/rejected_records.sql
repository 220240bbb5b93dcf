SELECT *,
    if(age IS NULL, [{'field': 'age', 'error': 'Field cannot be null'}], [])
    || if(office = '', [{'field': 'office', 'error': 'Field cannot be empty'}], [])
    || if(office IS NULL, [{'field': 'office', 'error': 'Field cannot be null'}], [])
    AS failed_validations
FROM person_events
WHERE age IS NULL OR coalesce(office, '') = ''
