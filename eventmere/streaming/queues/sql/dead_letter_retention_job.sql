SELECT DISTINCT
    message_id, body, sent_at, receive_count, error_text, sent_at + to_hours(24) AS expires_at
FROM dead_letters
WHERE sent_at > TIMESTAMPTZ '2025-04-27 00:00:00+00'
