SELECT file_id, declared_lines, coalesce(landed, 0) AS landed_lines,
    CASE
        WHEN announced_at IS NULL THEN 'unannounced'
        WHEN declared_lines = landed_lines THEN 'complete'
        WHEN landed IS NULL THEN 'missing'
        WHEN declared_lines IS NULL THEN 'uncounted'
        WHEN landed < declared_lines THEN 'short'
        ELSE 'long'
    END AS status
FROM file_manifests
FULL JOIN (SELECT file_id, count(*) AS landed FROM person_lines GROUP BY ALL) USING (file_id)
