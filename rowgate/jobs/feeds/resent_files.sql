SELECT file_id, len(content) AS lines,
    first_value(file_id) OVER (PARTITION BY content ORDER BY arrived, file_id) AS original_file_id,
    original_file_id <> file_id AS resent
FROM (
    SELECT file_id, list(line ORDER BY line) AS content, min(landed_at) AS arrived
    FROM person_lines
    GROUP BY file_id
)
