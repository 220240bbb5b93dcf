SELECT pattern, count(*) AS events, count(DISTINCT sender) AS senders,
    count(*) / sum(count(*)) OVER () AS share, min(event_id) AS example_event_id
FROM (
    SELECT *,
        concat_ws('|',
            if(name = '', 'name:notEmpty', NULL), if(name IS NULL, 'name:notNull', NULL),
            if(office = '', 'office:notEmpty', NULL), if(age IS NULL, 'age:notNull', NULL),
            if(email = '', 'email:notEmpty', NULL), if(email IS NULL, 'email:notNull', NULL),
            if(address.city IS NULL, 'address.city:notNull', NULL)
        ) AS pattern
    FROM unique_events
)
WHERE pattern <> ''
GROUP BY pattern
