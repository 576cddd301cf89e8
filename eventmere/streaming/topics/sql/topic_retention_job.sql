WITH live AS (SELECT * FROM ({{group_positions}}) WHERE group_id = 'analytics-group'),
judged AS (
    SELECT
        *,
        min(record_offset) FILTER (appended_at > TIMESTAMPTZ '2025-04-21 00:00:00+00')
            OVER (PARTITION BY topic, partition_no) AS start_offset,
        coalesce(record_offset >= start_offset, false) AS is_kept
    FROM topic_records
)
SELECT
    topic,
    partition_no,
    start_offset,
    count(*) FILTER (is_kept) AS kept_records,
    count(*) FILTER (NOT is_kept) AS expired_records,
    count(*) FILTER (NOT is_kept AND record_offset >= next_offset) AS expired_unread
FROM judged LEFT JOIN live USING (topic, partition_no)
GROUP BY ALL
