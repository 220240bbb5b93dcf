SELECT event_id, sender, name, age, office
FROM unique_events
ANTI JOIN (SELECT event_id FROM messages WHERE topic = 'person') USING (event_id)
WHERE NOT rejected
