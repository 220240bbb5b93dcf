SELECT unnest(['review', 'audit', 'backup']) AS folder, event_id, name, age, office,
    failed_validations, TIMESTAMP '2025-04-01 00:00:00' AS dt
FROM checked_events
WHERE rejected
