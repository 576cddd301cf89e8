SELECT
    group_id,
    topic,
    shown_event AS event,
    count(*) AS record_count,
    max(appended_at) AS last_appended_at
FROM ({{decoded_records}}) JOIN ({{group_positions}}) USING (topic, partition_no)
WHERE record_offset >= next_offset
GROUP BY ALL
