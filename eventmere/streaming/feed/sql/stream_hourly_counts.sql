SELECT
    date_trunc('hour', ts) AS window_start,
    event,
    count(*) AS event_count,
    count(*) FILTER (received_at > date_trunc('hour', ts) + to_hours(2)) AS late_count,
    sum(amount)::DOUBLE AS total_amount
FROM event_log
WHERE ts IS NOT NULL
GROUP BY 1, 2
