WITH moves AS (
    SELECT user_id, ts, arg_max(country, seq) AS country
    FROM event_log
    WHERE event = 'signup' AND country <> '' AND ts IS NOT NULL
    GROUP BY ALL
),
sales AS (SELECT user_id, ts, amount FROM event_log WHERE event = 'purchase')
SELECT country, count(*) AS purchase_count, sum(amount)::DOUBLE AS total_amount
FROM sales ASOF LEFT JOIN moves ON sales.user_id = moves.user_id AND sales.ts >= moves.ts
GROUP BY country
