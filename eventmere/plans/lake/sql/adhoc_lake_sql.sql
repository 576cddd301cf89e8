WITH logged AS ({{decoded_lines}})
SELECT
    country,
    max(total_amount) AS reported_amount,
    (
        SELECT sum(amount)::DOUBLE FROM purchases JOIN signups USING (user_id)
        WHERE signups.country = sales.country
    ) AS booked_amount,
    (
        SELECT count(*) FROM logged WHERE event = 'signup' AND logged.country = sales.country
    ) AS logged_signups
FROM ({{accepted_sales}}) AS sales
WHERE country IS NOT NULL
GROUP BY country
