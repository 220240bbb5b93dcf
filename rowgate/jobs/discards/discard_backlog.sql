WITH answers AS (
    SELECT event_id, min(answered_at) AS answered_at
    FROM (
        SELECT event_id, submitted_at AS answered_at FROM corrections
        UNION ALL
        SELECT retry_of, received_at FROM unique_events WHERE NOT rejected
    )
    WHERE answered_at < '2025-03-29'
    GROUP BY event_id
),
discards AS (
    SELECT sender,
        if(answered_at < received_at, 0, epoch_us(answered_at) - epoch_us(received_at)) AS wait,
        if(answered_at IS NULL, TIMESTAMP '2025-03-29' - received_at, NULL) AS open_for
    FROM unique_events LEFT JOIN answers USING (event_id)
    WHERE rejected AND received_at < '2025-03-29'
)
SELECT sender, count(*) AS rejected, count(wait) AS answered,
    count(*) FILTER (open_for < INTERVAL 24 HOURS) AS open_under_1d,
    count(*) FILTER (open_for BETWEEN INTERVAL 24 HOURS AND INTERVAL 168 HOURS) AS open_1d_to_7d,
    count(*) FILTER (open_for > INTERVAL 168 HOURS) AS open_over_7d,
    median(wait) / 3600e6 AS median_hours
FROM discards
GROUP BY sender
