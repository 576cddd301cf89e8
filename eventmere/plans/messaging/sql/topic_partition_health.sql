WITH top_keys AS (
    SELECT topic, partition_no, record_key AS top_bytes, count(*) AS top_records
    FROM topic_records
    WHERE record_key IS NOT NULL
    GROUP BY topic, partition_no, record_key
    WINDOW by_load AS (PARTITION BY topic, partition_no ORDER BY count(*) DESC, record_key)
    QUALIFY row_number() OVER by_load = 1
)
SELECT
    topic,
    partition_no,
    count(*) AS record_count,
    max(record_offset) - min(record_offset) + 1 - count(*) AS missing_offsets,
    count(*) - count(record_key) AS keyless_records,
    count(DISTINCT record_key) AS unique_keys,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
    try(decode(top_bytes)) AS top_key,
    coalesce(top_records, 0) AS top_key_records,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM topic_records LEFT JOIN top_keys USING (topic, partition_no)
GROUP BY topic, partition_no, top_bytes, top_records
