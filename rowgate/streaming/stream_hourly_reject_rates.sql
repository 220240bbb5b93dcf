SELECT sender, date_trunc('hour', event_time) AS window_start, count(*) AS events,
    count(*) FILTER (NOT e.rejected) AS accepted, count(*) FILTER (e.rejected) AS rejected,
    count(*) FILTER (e.rejected) / count(*) AS reject_rate
FROM unique_events e
WHERE received_at <= event_time + INTERVAL 24 HOURS
GROUP BY 1, 2
