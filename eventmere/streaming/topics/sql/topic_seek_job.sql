WITH previous AS (
    SELECT topic, partition_no, arg_max(next_offset, commit_id) AS previous_offset
    FROM group_commits
    WHERE group_id = 'analytics-group'
    GROUP BY ALL
),
starts AS (
    SELECT
        topic,
        partition_no,
        coalesce(
            min(record_offset) FILTER (appended_at >= TIMESTAMPTZ '2025-03-28 00:00:00+00'),
            max(record_offset) + 1
        ) AS start_offset
    FROM topic_records
    WHERE starts_with(topic, 'web-')
    GROUP BY ALL
)
SELECT
    topic,
    partition_no,
    previous_offset,
    start_offset,
    count(*) FILTER (record_offset >= start_offset) AS records_read,
    count(*) FILTER (record_offset BETWEEN start_offset AND previous_offset - 1) AS records_reread,
    count(*) FILTER (record_offset BETWEEN previous_offset AND start_offset - 1) AS records_skipped,
    if(start_offset IS NULL, previous_offset, max(record_offset) + 1) AS next_offset
FROM topic_records
LEFT JOIN previous USING (topic, partition_no)
LEFT JOIN starts USING (topic, partition_no)
GROUP BY topic, partition_no, previous_offset, start_offset
