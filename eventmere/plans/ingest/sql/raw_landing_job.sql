SELECT event, user_id, country, email, item_id, amount, ts FROM event_log
