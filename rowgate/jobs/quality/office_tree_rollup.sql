WITH RECURSIVE covers AS (
    SELECT office, office AS covered FROM offices
    UNION
    SELECT covers.office, child.office FROM covers JOIN offices child ON child.parent_office = covered
)
SELECT covers.office, count(DISTINCT covered) AS offices_covered, count(event_id) AS events,
    count(*) FILTER (e.rejected) AS rejected, count(DISTINCT person_id) AS persons,
    count(*) FILTER (e.rejected) / nullif(count(event_id), 0) AS reject_rate
FROM covers LEFT JOIN unique_events e ON e.office = covered
GROUP BY covers.office
