WITH contents AS (
    SELECT 'no email' AS held, count(*) AS records, count(DISTINCT event_id) AS events
    FROM person_events
    WHERE email IS NULL
    UNION ALL
    SELECT 'rejected', count(*), count(DISTINCT event_id) FROM checked_events WHERE rejected
    UNION ALL
    SELECT 'nothing', 0, 0
)
SELECT run_no, folder, records, events
FROM (
    VALUES (1, 'daily', 'no email'), (1, 'weekly', 'no email'),
        (2, 'daily', 'rejected'), (2, 'weekly', 'no email'),
        (3, 'daily', 'rejected'), (3, 'weekly', 'nothing')
) runs (run_no, folder, held)
JOIN contents USING (held)
