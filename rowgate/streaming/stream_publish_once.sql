SELECT event_id, if(rejected, 'discards', 'topic') AS destination, name, age, office
FROM unique_events
