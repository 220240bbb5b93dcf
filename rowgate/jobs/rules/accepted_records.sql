SELECT * FROM person_events WHERE age IS NOT NULL AND office <> ''
