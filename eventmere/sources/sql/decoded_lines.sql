WITH payloads AS (SELECT *, line_text AS payload FROM event_lines)
{{decoded_events}}
