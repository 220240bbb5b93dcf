SELECT name, age, office, record ->> 'email' AS email,
    record ->> '$.address.city' AS city, record ->> '$.address.zip' AS zip,
    CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS tags,
    record ->> 'ts' AS ts, malformed_line
FROM person_records
