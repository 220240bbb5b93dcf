WITH history AS (
    SELECT *,
        last_value(
            CASE WHEN NOT rejected AND age BETWEEN 16 AND 100 THEN struct_pack(event_id, age) END
            IGNORE NULLS
        ) OVER so_far AS last_age,
        last_value(
            CASE WHEN NOT rejected AND listed THEN struct_pack(event_id, office) END IGNORE NULLS
        ) OVER so_far AS last_office
    FROM unique_events LEFT JOIN (SELECT office, true AS listed FROM offices) USING (office)
    WHERE person_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY person_id ORDER BY received_at, event_id)
)
SELECT event_id, person_id, coalesce(age, last_age.age) AS age,
    if(office = '', last_office.office, office) AS office,
    CASE WHEN history.age IS NULL THEN last_age.event_id END AS age_event_id,
    CASE WHEN history.office = '' THEN last_office.event_id END AS office_event_id
FROM history
WHERE rejected AND coalesce(age, last_age.age) IS NOT NULL
    AND (office IS DISTINCT FROM '' OR last_office.office IS NOT NULL)
