SELECT feed, file_id, line_no, sender, line, if(doc IS NULL, 'not_json', 'wrong_shape') AS cause
FROM parsed_lines
WHERE records IS NULL
