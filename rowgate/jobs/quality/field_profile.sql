SELECT sender, field, count(*) AS events, count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = '') AS empty_values,
    count(*) FILTER (regexp_full_match(value, '[ \t]+')) AS blank_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value)::INTEGER) FILTER (field NOT IN ('person_id', 'age', 'hired_on')) AS max_length
FROM event_fields
WHERE field IN (
    'op', 'person_id', 'name', 'age', 'office', 'email', 'address.city', 'address.zip', 'hired_on'
)
GROUP BY sender, field
