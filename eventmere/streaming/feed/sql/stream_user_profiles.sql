SELECT
    user_id,
    count(*) AS event_count,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    last(country ORDER BY ts, seq) FILTER (event = 'signup' AND country <> '') AS country,
    coalesce(last(event ORDER BY ts, seq) FILTER (event IN ('login', 'logout')) = 'login', false)
        AS logged_in,
    count(*) FILTER (event = 'purchase') AS purchase_count,
    coalesce(sum(amount) FILTER (event = 'purchase'), 0)::DOUBLE AS total_amount
FROM event_log
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
