WITH failures AS (
    SELECT message_id, count(*) AS failed FROM queue_receives WHERE deleted_at IS NULL GROUP BY ALL
),
outcomes AS (
    SELECT
        message_id,
        coalesce(failed, 0) AS failed,
        CASE WHEN NOT is_valid THEN 'bad_body' WHEN failed >= 3 THEN 'handler_failed' END AS error
    FROM ({{decoded_messages}}) LEFT JOIN failures USING (message_id)
)
SELECT
    message_id,
    if(error IS NULL, 'done', 'dead') AS status,
    if(error IS NULL, failed + 1, 3)::INTEGER AS receive_count,
    error AS last_error
FROM outcomes
