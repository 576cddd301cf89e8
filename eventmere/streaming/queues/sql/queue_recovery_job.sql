WITH payloads AS (
    SELECT message_id, body AS payload, sent_at, true AS is_queued FROM queue_messages
    UNION
    SELECT message_id, body, sent_at, false
    FROM dead_letters ANTI JOIN queue_messages USING (message_id)
),
failures AS (
    SELECT message_id, count(*) AS failed FROM queue_receives WHERE deleted_at IS NULL GROUP BY ALL
),
outcomes AS (
    SELECT
        *,
        CASE
            WHEN is_queued AND is_valid AND coalesce(failed, 0) < 3 THEN 'done'
            WHEN sent_at <= TIMESTAMPTZ '2025-04-27 00:00:00+00' THEN 'expired'
            WHEN is_valid THEN 'recovered'
            ELSE 'parked'
        END AS outcome
    FROM ({{decoded_events}}) LEFT JOIN failures USING (message_id)
)
SELECT
    message_id,
    outcome,
    CASE
        WHEN outcome = 'done' THEN coalesce(failed, 0) + 1
        ELSE if(is_queued, 3, 0) + if(outcome = 'recovered', 1, 0)
    END::INTEGER AS receives
FROM outcomes
