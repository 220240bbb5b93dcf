SELECT file_id, line_no, name, age, office,
    CASE
        WHEN 4 * sum(rejected::INTEGER) OVER same_file > count(*) OVER same_file THEN 'held'
        WHEN rejected THEN 'discards'
        ELSE 'topic'
    END AS destination
FROM person_records
WINDOW same_file AS (PARTITION BY file_id)
