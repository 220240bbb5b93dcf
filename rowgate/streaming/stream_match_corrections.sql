SELECT e.event_id, correction_id, sender, received_at, submitted_at
FROM unique_events e
LEFT JOIN corrections c ON c.event_id = e.event_id
    AND submitted_at BETWEEN received_at AND received_at + INTERVAL 48 HOURS
WHERE rejected
