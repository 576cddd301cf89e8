SELECT line_id, event, user_id, country, total_amount
FROM ({{accepted_sales}}) JOIN ({{decoded_lines}}) USING (country)
