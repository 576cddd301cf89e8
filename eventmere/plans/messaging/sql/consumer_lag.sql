WITH history AS (
    SELECT *, next_offset < lag(next_offset) OVER in_order AS is_rewind
    FROM group_commits
    WINDOW in_order AS (PARTITION BY group_id, topic, partition_no ORDER BY commit_id)
),
positions AS (
    SELECT
        group_id,
        topic,
        partition_no,
        arg_max(next_offset, commit_id) AS next_offset,
        count(*) FILTER (is_rewind) AS rewinds
    FROM history
    GROUP BY ALL
)
SELECT
    group_id,
    topic,
    partition_no,
    next_offset,
    max(record_offset) + 1 AS end_offset,
    count(*) FILTER (record_offset >= next_offset) AS lag_records,
    min(appended_at) FILTER (record_offset >= next_offset) AS oldest_unread_at,
    rewinds,
    coalesce(next_offset < min(record_offset), false) AS behind_retention
FROM positions LEFT JOIN topic_records USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, next_offset, rewinds
