SELECT ['sender_office', 'sender', 'office', 'total'][grouping(sender, office) + 1] AS grain,
    sender, office, count(*) AS events, count(*) FILTER (e.rejected) AS rejected,
    count(*) FILTER (office = '') AS empty_office, count(*) FILTER (age IS NULL) AS null_age,
    count(DISTINCT person_id) FILTER (e.rejected) AS persons_affected,
    count(*) FILTER (e.rejected) / count(*) AS reject_rate
FROM unique_events e
GROUP BY CUBE (sender, office)
HAVING count(*) > 0
