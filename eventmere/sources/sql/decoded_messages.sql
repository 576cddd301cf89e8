WITH payloads AS (SELECT DISTINCT *, body AS payload FROM queue_messages)
{{decoded_events}}
