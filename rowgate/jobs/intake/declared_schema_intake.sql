SELECT file_id, line_no, name, typed_age AS age, office,
    CASE
        WHEN malformed_line IS NOT NULL THEN 'malformed'
        WHEN r.age IS NOT NULL AND typed_age IS NULL THEN 'mistyped'
        WHEN rejected THEN 'rejected'
        ELSE 'accepted'
    END AS outcome
FROM (
    SELECT *,
        CASE WHEN json_type(record, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(age AS INTEGER) END AS typed_age
    FROM person_records
) r
