WITH RECURSIVE members AS (
    SELECT feed, NULL::VARCHAR AS field_path, record AS value FROM feed_records
    UNION ALL
    SELECT feed, concat_ws('.', field_path, member.key), member.value
    FROM members, json_each(if(json_type(members.value) = 'OBJECT', members.value, '{}')) member
),
kinds AS (
    SELECT feed, field_path,
        CASE
            WHEN json_type(value) = 'NULL' OR value::VARCHAR = '""' THEN NULL
            WHEN NOT regexp_full_match(value, '-?\d{1,38}') THEN json_type(value)
            WHEN try_cast(value::VARCHAR AS BIGINT) IS NOT NULL THEN 'LONG'
            WHEN value IS NOT NULL THEN 'WIDE'
        END AS kind
    FROM members
    WHERE field_path IS NOT NULL
),
typed AS (
    SELECT feed, field_path,
        CASE
            WHEN bool_and(kind = 'LONG') THEN 'bigint'
            WHEN bool_and(kind IN ('LONG', 'WIDE')) THEN 'decimal'
            WHEN bool_and(kind IN ('LONG', 'WIDE', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string'
        END AS data_type
    FROM kinds
    GROUP BY feed, field_path
)
SELECT *
FROM typed child
WHERE NOT EXISTS (
    SELECT 1 FROM typed parent
    WHERE parent.feed = child.feed AND parent.data_type <> 'struct'
        AND starts_with(child.field_path, parent.field_path || '.')
)
