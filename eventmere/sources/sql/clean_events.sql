SELECT min(line_id) AS line_id, event, user_id, country, email, item_id, amount, ts
FROM (
    SELECT
        line_id,
        nullif(lower(trim(event, ' ')), '') AS event,
        user_id,
        nullif(upper(trim(country, ' ')), '') AS country,
        nullif(lower(trim(email, ' ')), '') AS email,
        nullif(trim(item_id, ' '), '') AS item_id,
        amount,
        ts
    FROM ({{decoded_lines}})
)
WHERE event IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
