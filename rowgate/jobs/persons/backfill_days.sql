SELECT day, event_id, age, office,
    if(redone, TIMESTAMP '2025-04-01 01:00:00', TIMESTAMP '2025-04-01 00:00:00') AS dt
FROM (
    SELECT *, received_at::DATE AS day, day BETWEEN '2025-03-10' AND '2025-03-16' AS redone
    FROM checked_events
)
WHERE NOT rejected AND NOT (redone AND office IS NULL)
