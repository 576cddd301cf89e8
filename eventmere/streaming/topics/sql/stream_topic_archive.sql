SELECT
    topic,
    partition_no,
    record_offset,
    appended_at::DATE AS append_date,
    lower(hex(record_key)) AS key_hex,
    sha256(record_value) AS value_sha256
FROM topic_records
