WITH countries AS (
    SELECT user_id, arg_max(country, seq) AS country
    FROM event_log
    WHERE event = 'signup' AND country <> ''
    GROUP BY user_id
)
SELECT
    countries.country,
    count(*) AS purchase_count,
    count(DISTINCT user_id) AS buyers,
    sum(amount)::DOUBLE AS total_amount
FROM event_log JOIN countries USING (user_id)
WHERE event = 'purchase'
GROUP BY countries.country
