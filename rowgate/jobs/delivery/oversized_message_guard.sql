SELECT event_id,
    2 + strlen(concat_ws(',',
        '"event_id":' || event_id, '"name":' || to_json(name), '"age":' || age,
        '"office":' || to_json(office), '"email":' || to_json(email), '"tags":' || to_json(tags)
    )) AS size_bytes,
    if(size_bytes <= 16384, 'topic', 'oversized') AS destination
FROM checked_events
WHERE NOT rejected
