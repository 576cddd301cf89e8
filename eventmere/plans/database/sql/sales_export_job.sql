SELECT country, sum(amount)::DOUBLE AS total_amount
FROM purchases JOIN signups USING (user_id)
WHERE country <> ''
GROUP BY country
