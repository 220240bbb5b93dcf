SELECT *, if(office = '' OR age IS NULL, 'still_rejected', 'recovered') AS outcome,
    nullif(
        if(office = '', [{'field': 'office', 'error': 'Field cannot be empty'}], [])
        || if(age IS NULL, [{'field': 'age', 'error': 'Field cannot be null'}], []), []
    ) AS failed_validations
FROM (
    SELECT event_id,
        coalesce(any_value(c.age ORDER BY submitted_at DESC, correction_id DESC), e.age) AS age,
        coalesce(
            any_value(c.office ORDER BY submitted_at DESC, correction_id DESC), e.office
        ) AS office
    FROM unique_events e JOIN corrections c USING (event_id)
    WHERE rejected
    GROUP BY event_id, e.age, e.office
)
