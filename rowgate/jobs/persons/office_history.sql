WITH marked AS (
    SELECT *, lead(changed_at) OVER timeline AS next_at,
        deleted OR coalesce(lag(deleted) OVER timeline, true)
            OR office IS DISTINCT FROM lag(office) OVER timeline AS starts_run
    FROM unique_events
    WHERE NOT rejected AND person_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY person_id ORDER BY changed_at, event_id)
),
numbered AS (
    SELECT *,
        sum(starts_run::INTEGER) OVER (PARTITION BY person_id ORDER BY changed_at, event_id) AS run_no
    FROM marked
    WHERE NOT deleted
)
SELECT person_id, run_no::INTEGER AS period_no, office, min(changed_at) AS valid_from,
    last(next_at ORDER BY changed_at, event_id) AS valid_to, count(*) AS events
FROM numbered
GROUP BY ALL
