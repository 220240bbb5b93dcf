WITH
raw_texts AS (
    SELECT 'person' AS feed, * FROM person_lines
    UNION ALL BY NAME SELECT 'office' AS feed, * FROM office_lines
    UNION ALL BY NAME SELECT DISTINCT 'topic' AS feed, *, value AS line FROM topic_messages
),
-- `doc` is null unless the text is strict JSON: DuckDB alone allows trailing commas and NaN.
strict_texts AS (
    SELECT *,
        CASE WHEN json_valid(line) AND NOT regexp_matches(
            regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i)nan|inf'
        ) THEN line::JSON END AS doc
    FROM raw_texts
),
-- `records` is null for a malformed line.
parsed_lines AS (
    SELECT feed, file_id, line_no, sender, landed_at, line, doc,
        regexp_full_match(line, '[ \t]*') AS blank,
        CASE
            WHEN regexp_full_match(line, '[ \t]*') THEN []::JSON[]
            WHEN json_type(doc) = 'OBJECT' THEN [doc]
            WHEN json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
                THEN json_extract(doc, '$[*]')
        END AS records
    FROM strict_texts
    WHERE feed <> 'topic'
),
feed_records AS (
    SELECT *, record ->> 'name' AS name, record ->> 'age' AS age, record ->> 'office' AS office
    FROM (
        SELECT feed, file_id, line_no, sender, landed_at,
            CASE WHEN records IS NULL THEN line END AS malformed_line,
            unnest(coalesce(records, [NULL::JSON])) AS record
        FROM parsed_lines
    )
),
person_records AS (
    SELECT *,
        office IS NOT DISTINCT FROM '' OR age IS NULL AS rejected,
        nullif(
            if(office = '', [{'field': 'office', 'error': 'Field cannot be empty'}], [])
            || if(age IS NULL, [{'field': 'age', 'error': 'Field cannot be null'}], []), []
        ) AS failed_validations
    FROM feed_records
    WHERE feed = 'person'
),
messages AS (
    SELECT topic, partition_no, offset_no, appended_at, value,
        CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS record,
        CASE WHEN json_type(doc, '$.event_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'event_id' AS BIGINT) END AS event_id
    FROM strict_texts
    WHERE feed = 'topic'
),
-- Every row of person_events under the intake rules; `unique_events` drops redeliveries.
checked_events AS (
    SELECT *,
        office IS NOT DISTINCT FROM '' OR age IS NULL AS rejected,
        nullif(
            if(office = '', [{'field': 'office', 'error': 'Field cannot be empty'}], [])
            || if(age IS NULL, [{'field': 'age', 'error': 'Field cannot be null'}], []), []
        ) AS failed_validations,
        coalesce(event_time, received_at) AS changed_at,
        op IS NOT DISTINCT FROM 'delete' AS deleted
    FROM person_events
),
unique_events AS (SELECT DISTINCT * FROM checked_events),
latest_accepted AS (
    SELECT * FROM unique_events
    WHERE NOT rejected AND person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY changed_at DESC, event_id DESC) = 1
),
-- One row per event and field that a rule can name, with the value as text.
event_fields AS (
    SELECT id AS event_id, origin AS sender, arrival AS received_at, field, value
    FROM (
        SELECT event_id AS id, sender AS origin, received_at AS arrival, COLUMNS(*)::VARCHAR,
            address.city AS "address.city", address.zip AS "address.zip"
        FROM (SELECT DISTINCT * FROM person_events)
    ) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, origin, arrival))))
),
-- The rules that count, from the stored sets that are not refused.
stored_rules AS (
    SELECT *
    FROM (SELECT DISTINCT rule_set, entry_no, field, unnest(validations) AS rule_name FROM field_rules)
    WHERE rule_name IN ('notNull', 'notEmpty')
    QUALIFY bool_and(
        lower(field) IN (
            'event_id', 'sender', 'received_at', 'event_time', 'op', 'retry_of', 'person_id',
            'name', 'age', 'office', 'email', 'address.city', 'address.zip', 'fte', 'active',
            'hired_on', 'badge', 'manager_id'
        ) OR lower(field) IN ('address', 'tags') AND rule_name = 'notNull'
    ) OVER (PARTITION BY rule_set)
),
stored_rule_failures AS (
    SELECT r.*, f.event_id
    FROM stored_rules r JOIN event_fields f ON f.field = lower(r.field)
    WHERE if(r.rule_name = 'notNull', f.value IS NULL, f.value = '')
)
