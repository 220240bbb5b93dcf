SELECT unnest(['person', 'person_audit', 'person_backup']) AS topic, event_id, name, age, office,
    TIMESTAMP '2025-04-01 00:00:00' AS dt
FROM checked_events
WHERE NOT rejected
