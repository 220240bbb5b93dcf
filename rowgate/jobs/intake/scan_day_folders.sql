SELECT landed_at::DATE AS day, name, age, office FROM person_records
