WITH countries AS (
    SELECT user_id, arg_max(country, seq) AS country
    FROM event_log
    WHERE event = 'signup' AND country <> ''
    GROUP BY user_id
)
SELECT seq, user_id, item_id, amount, ts, countries.country
FROM event_log JOIN countries USING (user_id)
WHERE event = 'purchase'
