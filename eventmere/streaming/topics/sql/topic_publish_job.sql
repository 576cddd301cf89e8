SELECT
    line_id,
    row_number() OVER (ORDER BY line_id) - 1 AS record_offset,
    user_id::VARCHAR AS record_key,
    line_text AS record_value,
    printf('Publicado: %s | user_id=%s (offset=%d)', padded_event, shown_user, record_offset)
        AS receipt
FROM ({{decoded_lines}})
WHERE is_valid
