SELECT event_id, sender,
    [{'field': 'office', 'error': 'Field cannot be empty'}] AS failed_validations
FROM person_events
WHERE office = ''
