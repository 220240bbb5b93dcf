WITH days AS (
    SELECT sender, received_at::DATE AS day, count(*) AS events,
        count(*) FILTER (e.rejected) AS rejected
    FROM unique_events e
    GROUP BY ALL
)
SELECT *, rejected / events AS reject_rate,
    sum(rejected) OVER last_week / sum(events) OVER last_week AS reject_rate_7d,
    (rank() OVER (PARTITION BY day ORDER BY rejected DESC))::INTEGER AS day_rank
FROM days
WINDOW last_week AS (PARTITION BY sender ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
