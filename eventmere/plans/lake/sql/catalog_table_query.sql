SELECT received_at::DATE AS received_date, event, count(*) AS event_count
FROM event_log
GROUP BY ALL
