WITH bins AS (
    SELECT sender, low,
        count(*) FILTER (received_at < '2025-03-15') AS earlier_events,
        count(*) FILTER (received_at >= '2025-03-15') AS later_events,
        (count(*) FILTER (received_at < '2025-03-15' AND age BETWEEN low AND high) + 1)
            / (earlier_events + 7) AS earlier_share,
        (count(*) FILTER (received_at >= '2025-03-15' AND age BETWEEN low AND high) + 1)
            / (later_events + 7) AS later_share
    FROM unique_events,
        (VALUES (-1e10, 15), (16, 29), (30, 39), (40, 49), (50, 59), (60, 100), (101, 1e10))
        ranges (low, high)
    WHERE age IS NOT NULL
    GROUP BY sender, low
)
SELECT sender, earlier_events, later_events,
    sum((later_share - earlier_share) * ln(later_share / earlier_share)) AS drift
FROM bins
WHERE earlier_events > 0 AND later_events > 0
GROUP BY ALL
