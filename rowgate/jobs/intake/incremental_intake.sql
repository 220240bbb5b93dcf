SELECT file_id, line_no, 1 AS run_no, if(rejected, 'rejected', 'accepted') AS outcome,
    name, age, office
FROM person_records
