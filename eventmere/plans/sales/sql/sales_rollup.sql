WITH sales AS (
    SELECT
        nullif(country, '') AS country,
        date_trunc('week', purchases.ts)::DATE AS week_start,
        user_id,
        amount
    FROM purchases LEFT JOIN signups USING (user_id)
)
SELECT
    ['country_week', 'country', 'week', 'all'][grouping(country, week_start) + 1] AS grain,
    country,
    week_start,
    count(*) AS purchase_count,
    count(DISTINCT user_id) AS buyers,
    sum(amount)::DOUBLE AS total_amount
FROM sales
GROUP BY CUBE (country, week_start)
HAVING count(*) > 0
