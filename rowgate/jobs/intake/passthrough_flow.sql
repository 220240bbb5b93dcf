SELECT unnest(['folder', 'topic']) AS destination, office, record ->> 'day' AS day,
    CASE WHEN json_type(record, '$.desks') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> 'desks' AS BIGINT) END AS desks,
    CASE WHEN json_type(record, '$.geo.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (record ->> '$.geo.lat')::DOUBLE END AS lat,
    malformed_line
FROM feed_records
WHERE feed = 'office'
