WITH live AS (SELECT * FROM ({{group_positions}}) WHERE group_id = 'analytics-group')
SELECT
    topic,
    partition_no,
    record_offset,
    is_valid,
    event,
    user_id,
    country,
    ts_text AS ts,
    coalesce(record_offset < next_offset, false) AS seen_live
FROM ({{decoded_records}}) LEFT JOIN live USING (topic, partition_no)
