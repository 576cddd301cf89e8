WITH judged AS (
    SELECT *, unnest([60, 600, 3600, 21600, 86400, 604800]) AS allowance_seconds
    FROM event_log
    WHERE ts IS NOT NULL
)
SELECT
    event,
    allowance_seconds,
    count(*) AS event_count,
    count(*) FILTER (received_at > ts + to_seconds(allowance_seconds)) AS late_count,
    (sum(amount) FILTER (received_at > ts + to_seconds(allowance_seconds)))::DOUBLE AS late_amount,
    late_count / event_count AS late_share
FROM judged
GROUP BY event, allowance_seconds
