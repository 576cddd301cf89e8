SELECT event, count(*) AS total, count(DISTINCT user_id) AS unique_users
FROM ({{decoded_lines}})
WHERE is_valid
GROUP BY event
