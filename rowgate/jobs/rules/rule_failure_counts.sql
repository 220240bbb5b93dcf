SELECT rule_set, entry_no, rule_name, field,
    count(event_id) AS failed,
    count(*) FILTER (faults = 1) AS only_failure,
    count(event_id) / (SELECT nullif(count(*), 0) FROM unique_events) AS failure_rate
FROM stored_rules
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY rule_set, event_id) AS faults FROM stored_rule_failures
) USING (rule_set, entry_no, rule_name, field)
GROUP BY rule_set, entry_no, rule_name, field
