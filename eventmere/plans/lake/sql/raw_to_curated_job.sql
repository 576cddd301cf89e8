WITH clean AS ({{clean_events}}),
countries AS (
    SELECT user_id, arg_max(country, line_id) AS country
    FROM clean
    WHERE event = 'signup' AND country IS NOT NULL
    GROUP BY user_id
)
SELECT
    'event_summary' AS dataset,
    event AS group_name,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    NULL::DOUBLE AS total_amount
FROM clean
GROUP BY event
UNION ALL
SELECT 'sales_by_country', countries.country, count(*), count(DISTINCT user_id), sum(amount)::DOUBLE
FROM clean JOIN countries USING (user_id)
WHERE event = 'purchase'
GROUP BY countries.country
