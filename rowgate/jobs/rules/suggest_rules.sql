WITH trials AS (
    SELECT sender, field, 'notNull' AS rule_name, received_at, value IS NULL AS fails
    FROM event_fields
    WHERE field IN (
        'op', 'name', 'office', 'email', 'address.city', 'address.zip', 'person_id', 'age', 'hired_on'
    )
    UNION ALL
    SELECT sender, field, 'notEmpty', received_at, value = ''
    FROM event_fields
    WHERE field IN ('op', 'name', 'office', 'email', 'address.city', 'address.zip')
),
tallies AS (
    SELECT sender, field, rule_name,
        count(*) FILTER (received_at < '2025-03-22') AS history_events,
        count(*) FILTER (received_at < '2025-03-22' AND fails) AS history_failures,
        count(*) FILTER (received_at >= '2025-03-22') AS later_events,
        count(*) FILTER (received_at >= '2025-03-22' AND fails) AS later_failures
    FROM trials
    GROUP BY ALL
)
SELECT *, if(later_events > 0, 50 * later_failures <= later_events, NULL) AS holds
FROM tallies
WHERE history_events >= 20 AND 50 * history_failures <= history_events
