WITH payloads AS (SELECT *, try(decode(record_value)) AS payload FROM topic_records)
{{decoded_events}}
