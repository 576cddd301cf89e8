SELECT event, user_id, country, email, ts FROM ({{decoded_lines}}) WHERE event = 'signup'
