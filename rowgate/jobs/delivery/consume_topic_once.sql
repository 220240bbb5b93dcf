SELECT topic, event_id, partition_no, offset_no, record ->> 'name' AS name,
    CASE WHEN json_type(record, '$.age') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> 'age' AS INTEGER) END AS age,
    record ->> 'office' AS office, record ->> 'dt' AS dt,
    count(*) OVER (PARTITION BY topic, event_id) AS copies
FROM messages
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, event_id ORDER BY appended_at, partition_no, offset_no
) = 1
