SELECT
    topic,
    (row_number() OVER in_order)::INTEGER AS peek_no,
    partition_no,
    record_offset,
    try(decode(record_key)) AS key_text,
    try(decode(record_value)) AS value_text,
    octet_length(record_value) AS value_bytes
FROM topic_records
WINDOW in_order AS (PARTITION BY topic ORDER BY record_offset, partition_no)
QUALIFY peek_no <= 5
