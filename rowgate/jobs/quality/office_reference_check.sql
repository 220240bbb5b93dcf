WITH spellings AS (
    SELECT office, known,
        translate(office, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM (SELECT office, false AS known FROM person_events UNION SELECT office, true FROM offices)
),
nearest AS (
    SELECT used.office, code.office AS matched_office
    FROM spellings used, spellings code
    WHERE NOT used.known AND code.known AND levenshtein(used.folded, code.folded) <= 2
    QUALIFY row_number() OVER (
        PARTITION BY used.office
        ORDER BY used.office <> code.office, levenshtein(used.folded, code.folded), code.office
    ) = 1
)
SELECT e.office, count(*) AS events,
    CASE WHEN matched_office = e.office THEN 'known' WHEN matched_office IS NULL THEN 'unknown'
        ELSE 'near' END AS status,
    matched_office, count(*) FILTER (received_at::DATE > closed_on) AS after_closing
FROM unique_events e
LEFT JOIN nearest USING (office)
LEFT JOIN offices ON offices.office = matched_office
WHERE NOT rejected AND e.office IS NOT NULL
GROUP BY e.office, matched_office
