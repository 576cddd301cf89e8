-- The least seq is the one kept when all copies of an event arrive in one batch, or in order.
SELECT event, user_id, country, email, item_id, amount, ts, min(seq) AS seq
FROM event_log
GROUP BY ALL
