SELECT event_id, sender, coalesce(copies, 0) AS messages,
    CASE
        WHEN sender IS NULL THEN 'unknown_event'
        WHEN rejected THEN 'published_reject'
        WHEN copies IS NULL THEN 'missing'
        WHEN copies = 1 THEN 'delivered'
        ELSE 'repeated'
    END AS status
FROM unique_events
FULL JOIN (
    SELECT event_id, count(*) AS copies
    FROM messages
    WHERE topic = 'person' AND event_id IS NOT NULL
    GROUP BY ALL
) USING (event_id)
WHERE copies > 0 OR NOT rejected
