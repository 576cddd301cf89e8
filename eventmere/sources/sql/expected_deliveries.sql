SELECT shown_event AS event, count(*) AS deliveries, count(DISTINCT shown_user) AS senders
FROM ({{decoded_lines}})
WHERE is_valid
GROUP BY shown_event
