SELECT event_id,
    if(address IS NULL, [{'field': 'address', 'error': 'Field cannot be null'}], [])
    || if(address.city = '', [{'field': 'address.city', 'error': 'Field cannot be empty'}], [])
    || if(address.city IS NULL, [{'field': 'address.city', 'error': 'Field cannot be null'}], [])
    || if(tags IS NULL, [{'field': 'tags', 'error': 'Field cannot be null'}], [])
    || if(fte IS NULL, [{'field': 'fte', 'error': 'Field cannot be null'}], [])
    || if(active IS NULL, [{'field': 'active', 'error': 'Field cannot be null'}], [])
    || if(octet_length(badge) = 0, [{'field': 'badge', 'error': 'Field cannot be empty'}], [])
    AS failed_validations
FROM person_events
