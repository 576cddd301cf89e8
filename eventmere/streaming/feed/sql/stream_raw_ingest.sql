SELECT line_id, file_name, event, user_id, country, email, item_id, amount, ts
FROM ({{decoded_lines}})
WHERE is_valid
