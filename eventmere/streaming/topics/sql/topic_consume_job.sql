SELECT
    topic,
    partition_no,
    record_offset,
    shown_event AS event,
    shown_user AS user_id,
    coalesce(country, '') AS country,
    coalesce(ts_text, '') AS ts,
    printf('[offset=%d] %s', record_offset, message_line) AS display_line
FROM ({{decoded_records}}) JOIN ({{group_positions}}) USING (topic, partition_no)
WHERE group_id = 'analytics-group' AND record_offset >= next_offset AND is_valid
