SELECT *, count(*) OVER (PARTITION BY sender, reason) AS group_events
FROM (
    SELECT event_id, sender,
        CASE WHEN age IS NOT NULL THEN 'office' WHEN office = '' THEN 'both' ELSE 'age' END AS reason,
        name, age, office
    FROM unique_events
    WHERE rejected
)
QUALIFY row_number() OVER (PARTITION BY sender, reason ORDER BY sha256(event_id::VARCHAR)) <= 10
