WITH leavers AS (SELECT person_id FROM latest_accepted WHERE deleted),
erased_events AS (SELECT event_id FROM person_events SEMI JOIN leavers USING (person_id)),
held AS (
    SELECT 'person_events' AS store, received_at AS held_at,
        person_id IN (FROM leavers) AS goes, false AS unread
    FROM person_events
    UNION ALL
    SELECT 'person_lines', landed_at,
        json_type(record, '$.person_id') IN ('BIGINT', 'UBIGINT')
            AND try_cast(record ->> 'person_id' AS BIGINT) IN (FROM leavers),
        record IS NULL
    FROM person_records
    UNION ALL
    SELECT 'corrections', submitted_at, event_id IN (FROM erased_events), false FROM corrections
    UNION ALL
    SELECT 'topic_messages', m.appended_at, event_id IN (FROM erased_events), record IS NULL
    FROM topic_messages JOIN messages m USING (topic, partition_no, offset_no)
)
SELECT store, held_at::DATE AS day, count(*) FILTER (goes) AS erased,
    count(*) FILTER (goes IS NOT TRUE) AS kept, count(*) FILTER (unread) AS unreadable
FROM held
GROUP BY ALL
