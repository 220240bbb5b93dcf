SELECT file_id, count(*) AS lines, count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (file_id <> first_file AND NOT blank) AS seen_before,
    seen_before / greatest(lines - blank_lines, 1) AS overlap
FROM (
    SELECT *, regexp_full_match(line, '[ \t]*') AS blank,
        first_value(file_id) OVER (PARTITION BY line ORDER BY landed_at, file_id) AS first_file
    FROM person_lines
)
GROUP BY file_id
