SELECT
    ts::DATE AS sale_date,
    count(*) AS purchase_count,
    count(DISTINCT user_id) AS buyers,
    sum(amount)::DOUBLE AS total_amount,
    count(*) FILTER (received_at::DATE > ts::DATE) AS late_purchases
FROM event_log
WHERE event = 'purchase' AND ts IS NOT NULL
GROUP BY 1
