WITH periods AS (
    SELECT sender, min(landed_at) AS began, max(landed_at) AS ended
    FROM person_records
    WHERE record IS NOT NULL
    GROUP BY sender
)
SELECT sender, member.key AS field_name,
    CASE
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS records, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
    min(landed_at) > min(began) + INTERVAL 168 HOURS AS appeared,
    max(landed_at) < max(ended) - INTERVAL 168 HOURS AS vanished
FROM person_records JOIN periods USING (sender), json_each(record) member
GROUP BY 1, 2, 3
