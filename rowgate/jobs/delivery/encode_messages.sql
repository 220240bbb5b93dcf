SELECT event_id, 'person' AS topic,
    '{' || concat_ws(',',
        '"event_id":' || event_id,
        '"sender":' || to_json(sender),
        '"received_at":' || strftime(received_at, '"%Y-%m-%dT%H:%M:%S.%g"'),
        '"event_time":' || strftime(event_time, '"%Y-%m-%dT%H:%M:%S.%g"'),
        '"op":' || to_json(op),
        '"retry_of":' || retry_of,
        '"person_id":' || person_id,
        '"name":' || to_json(name),
        '"age":' || age,
        '"office":' || to_json(office),
        '"email":' || to_json(email),
        CASE WHEN address IS NOT NULL THEN '"address":{'
            || concat_ws(',', '"city":' || to_json(address.city), '"zip":' || to_json(address.zip))
            || '}' END,
        '"tags":' || to_json(tags),
        '"fte":' || CASE WHEN isnan(fte) THEN '"NaN"'
            WHEN isinf(fte) THEN if(fte > 0, '"Infinity"', '"-Infinity"') ELSE fte::VARCHAR END,
        '"active":' || active,
        '"hired_on":"' || hired_on || '"',
        '"badge":"' || base64(badge) || '"',
        '"manager_id":' || manager_id,
        '"dt":"2025-04-01T00:00:00.000Z"'
    ) || '}' AS value
FROM checked_events
WHERE NOT rejected
