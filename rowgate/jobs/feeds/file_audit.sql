SELECT file_id, lines, blank_lines, malformed_lines,
    count(line_no) AS records,
    count(*) FILTER (NOT r.rejected) AS accepted,
    count(*) FILTER (r.rejected) AS rejected,
    count(*) FILTER (office = '') AS empty_office,
    count(line_no) FILTER (age IS NULL) AS null_age
FROM (
    SELECT file_id, count(*) AS lines, count(*) FILTER (blank) AS blank_lines,
        count(*) FILTER (records IS NULL) AS malformed_lines
    FROM parsed_lines
    WHERE feed = 'person'
    GROUP BY file_id
)
LEFT JOIN person_records r USING (file_id)
GROUP BY ALL
