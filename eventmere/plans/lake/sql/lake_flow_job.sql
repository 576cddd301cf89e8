WITH events AS ({{decoded_lines}}),
sales AS (
    SELECT
        country,
        rank() OVER (ORDER BY sum(amount) DESC NULLS LAST) AS sales_rank,
        sum(amount)::DOUBLE AS total_amount
    FROM purchases JOIN signups USING (user_id)
    WHERE country <> ''
    GROUP BY country
),
signed_up AS (
    SELECT country, count(*) AS n FROM events WHERE event = 'signup' AND country <> '' GROUP BY ALL
),
logged AS (SELECT country, count(user_id) AS n FROM events GROUP BY ALL)
SELECT
    country,
    sales_rank,
    total_amount,
    coalesce(signed_up.n, 0) AS signup_count,
    coalesce(logged.n, 0) AS event_count
FROM sales FULL JOIN signed_up USING (country) LEFT JOIN logged USING (country)
