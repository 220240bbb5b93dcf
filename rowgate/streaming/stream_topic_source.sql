SELECT partition_no, offset_no,
    if(office = '' OR age IS NULL, 'person_dead', 'person_clean') AS target_topic, value,
    nullif(
        if(office = '', [{'field': 'office', 'error': 'Field cannot be empty'}], [])
        || if(age IS NULL, [{'field': 'age', 'error': 'Field cannot be null'}], []), []
    ) AS failed_validations
FROM (SELECT *, record ->> 'office' AS office, record ->> 'age' AS age FROM messages)
WHERE topic = 'person'
