WITH RECURSIVE identifiers AS (
    SELECT person_id, 'email:' || translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS identifier
    FROM person_events
    WHERE contains(email, '@')
    UNION
    SELECT person_id, 'badge:' || hex(badge) FROM person_events WHERE octet_length(badge) > 0
),
usable AS (
    SELECT * FROM identifiers
    WHERE person_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY identifier) <= 5
),
connected AS (
    SELECT person_id, person_id AS other FROM person_events WHERE person_id IS NOT NULL
    UNION
    SELECT connected.person_id, b.person_id
    FROM connected JOIN usable a ON a.person_id = other JOIN usable b USING (identifier)
)
SELECT person_id, min(other) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY ALL
