WITH days AS (
    SELECT sender, received_at::DATE AS day, count(*) AS events,
        count(*) FILTER (e.rejected) AS rejected
    FROM unique_events e
    GROUP BY ALL
),
baselines AS (
    SELECT today.*, (sum(earlier.rejected) + 1) / (sum(earlier.events) + 2) AS baseline_rate
    FROM days today JOIN days earlier ON earlier.sender = today.sender AND earlier.day < today.day
    GROUP BY ALL
)
SELECT *,
    (rejected - events * baseline_rate)
        / sqrt(events * baseline_rate * (1 - baseline_rate)) AS z_score,
    z_score > 3.09 AND rejected >= 3 AS spike
FROM baselines
