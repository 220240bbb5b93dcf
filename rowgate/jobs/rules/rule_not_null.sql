SELECT event_id, sender, [{'field': 'age', 'error': 'Field cannot be null'}] AS failed_validations
FROM person_events
WHERE age IS NULL
