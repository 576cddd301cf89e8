SELECT
    country,
    (row_number() OVER by_amount)::INTEGER AS item_rank,
    item_id,
    sum(amount)::DOUBLE AS total_amount,
    count(DISTINCT user_id) AS buyers
FROM purchases JOIN signups USING (user_id)
WHERE item_id IS NOT NULL AND amount IS NOT NULL AND country <> ''
GROUP BY country, item_id
WINDOW by_amount AS (PARTITION BY country ORDER BY sum(amount) DESC, item_id)
QUALIFY item_rank <= 10
