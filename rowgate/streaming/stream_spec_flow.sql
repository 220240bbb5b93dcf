SELECT if(failures = [], 'topic', 'discards') AS destination, office, day, desks,
    nullif(failures, []) AS failed_validations
FROM (
    SELECT office, record ->> 'day' AS day,
        CASE WHEN json_type(record, '$.desks') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'desks' AS BIGINT) END AS desks,
        if(office = '', [{'field': 'office', 'error': 'Field cannot be empty'}], [])
        || if(office IS NULL, [{'field': 'office', 'error': 'Field cannot be null'}], [])
        || if(desks IS NULL, [{'field': 'desks', 'error': 'Field cannot be null'}], []) AS failures
    FROM feed_records
    WHERE feed = 'office'
)
