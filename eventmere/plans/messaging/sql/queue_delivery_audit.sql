WITH sent AS (SELECT DISTINCT message_id, sent_at FROM queue_messages)
SELECT
    message_id,
    count(receipt_id) AS receives,
    count(deleted_at) AS deletes,
    CASE
        WHEN sent_at IS NULL THEN 'unknown_message'
        WHEN receives = 0 THEN 'waiting'
        WHEN deletes >= 2 THEN 'processed_twice'
        WHEN receives > 3 THEN 'over_limit'
        WHEN deletes = 1 THEN 'done'
        WHEN receives = 3 THEN 'dead'
        ELSE 'retrying'
    END AS status,
    (epoch_us(min(received_at)) - epoch_us(sent_at)) / 1e6 AS wait_seconds
FROM sent FULL JOIN queue_receives USING (message_id)
GROUP BY message_id, sent_at
