SELECT user_id, country, email, ts FROM signups
