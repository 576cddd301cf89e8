SELECT signups.country, count(*) AS purchase_count, sum(amount)::DOUBLE AS total_amount
FROM ({{decoded_records}}) JOIN signups USING (user_id)
WHERE event = 'purchase' AND signups.country <> ''
GROUP BY signups.country
