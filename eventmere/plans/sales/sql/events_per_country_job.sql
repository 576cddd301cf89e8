SELECT country, count(user_id) AS event_count
FROM ({{accepted_sales}}) JOIN ({{decoded_lines}}) USING (country)
GROUP BY country
