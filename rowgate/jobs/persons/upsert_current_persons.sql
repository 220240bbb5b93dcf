SELECT person_id, event_id, name, age, office, email, changed_at
FROM latest_accepted
WHERE NOT deleted
