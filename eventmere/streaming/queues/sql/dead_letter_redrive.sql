WITH payloads AS (SELECT DISTINCT *, body AS payload FROM dead_letters),
decided AS (
    SELECT
        message_id,
        receive_count,
        CASE
            WHEN sent_at <= TIMESTAMPTZ '2025-04-27 00:00:00+00' THEN 'expired'
            WHEN message_id IN (SELECT message_id FROM queue_messages) THEN 'already_queued'
            WHEN NOT is_valid THEN 'parked'
            ELSE 'requeued'
        END AS action
    FROM ({{decoded_events}})
)
SELECT message_id, action, if(action = 'requeued', 0, receive_count) AS receive_count FROM decided
