SELECT *
FROM (
    SELECT event_id,
        unnest([
            if(office IS NULL, 'null_office', NULL),
            if(regexp_full_match(office, '[ \t\r\n\x{A0}]+'), 'blank_office', NULL),
            if(regexp_full_match(coalesce(name, ''), '[ \t\r\n\x{A0}]*'), 'no_name', NULL),
            if(age < 16 OR age > 100, 'implausible_age', NULL)
        ]) AS finding,
        sender
    FROM unique_events
    WHERE NOT rejected
)
WHERE finding IS NOT NULL
