WITH RECURSIVE chains AS (
    SELECT event_id, event_id AS root_event_id, 1 AS attempt, rejected
    FROM unique_events
    WHERE retry_of IS NULL OR retry_of NOT IN (SELECT event_id FROM person_events)
    UNION ALL
    SELECT e.event_id, root_event_id, attempt + 1, e.rejected
    FROM chains JOIN unique_events e ON e.retry_of = chains.event_id
)
SELECT event_id, root_event_id, attempt, chain_events, chain_accepted
FROM unique_events
LEFT JOIN chains USING (event_id)
LEFT JOIN (
    SELECT root_event_id, count(*) AS chain_events, bool_or(NOT rejected) AS chain_accepted
    FROM chains
    GROUP BY ALL
) USING (root_event_id)
