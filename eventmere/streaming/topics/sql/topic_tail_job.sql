WITH starts AS (
    SELECT
        topic,
        partition_no,
        coalesce(
            max(record_offset) FILTER (appended_at < TIMESTAMPTZ '2025-04-14 00:00:00+00') + 1, 0
        ) AS start_offset
    FROM topic_records
    GROUP BY ALL
)
SELECT
    topic,
    partition_no,
    start_offset,
    count(*) FILTER (record_offset >= start_offset) AS records_read,
    count(*) FILTER (record_offset < start_offset) AS records_skipped,
    max(record_offset) + 1 AS next_offset
FROM topic_records JOIN starts USING (topic, partition_no)
GROUP BY ALL
