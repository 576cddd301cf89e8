SELECT line_id, user_id, country, email, ts_text AS ts, payload
FROM ({{decoded_lines}})
WHERE event = 'signup'
