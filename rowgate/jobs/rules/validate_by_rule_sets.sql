SELECT rule_set, event_id, failed_validations
FROM person_events
JOIN (
    SELECT rule_set, event_id,
        list(
            {'field': field, 'error': 'Field cannot be ' || if(rule_name = 'notNull', 'null', 'empty')}
            ORDER BY entry_no
        ) AS failed_validations
    FROM stored_rule_failures
    GROUP BY ALL
) USING (event_id)
