WITH filed AS (
    SELECT *, try_cast(record ->> 'person_id' AS BIGINT) AS person_id
    FROM (
        SELECT landed_at, file_id, line_no, unnest(records) AS record,
            generate_subscripts(records, 1) AS element
        FROM parsed_lines
        WHERE feed = 'person'
    )
    WHERE json_type(record, '$.person_id') IN ('BIGINT', 'UBIGINT') AND person_id IS NOT NULL
        AND (record ->> 'age') IS NOT NULL AND (record ->> 'office') IS DISTINCT FROM ''
    QUALIFY row_number() OVER (
        PARTITION BY person_id ORDER BY landed_at DESC, file_id DESC, line_no DESC, element DESC
    ) = 1
),
collected AS (
    SELECT * FROM unique_events
    WHERE NOT rejected AND person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY received_at DESC, event_id DESC) = 1
),
compared AS (
    SELECT person_id, file_id, line_no, event_id,
        CASE WHEN file_id IS NULL OR event_id IS NULL THEN [] ELSE
            if((record ->> 'name') IS DISTINCT FROM name, ['name'], [])
            || if((record ->> 'age') IS DISTINCT FROM age::VARCHAR, ['age'], [])
            || if((record ->> 'office') IS DISTINCT FROM office, ['office'], [])
        END AS differing_fields
    FROM filed FULL JOIN collected USING (person_id)
)
SELECT person_id, file_id, line_no, event_id,
    CASE
        WHEN event_id IS NULL THEN 'files_only'
        WHEN file_id IS NULL THEN 'events_only'
        WHEN len(differing_fields) > 0 THEN 'differ'
        ELSE 'agree'
    END AS status,
    differing_fields
FROM compared
