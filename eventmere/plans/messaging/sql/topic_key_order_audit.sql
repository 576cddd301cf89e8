SELECT topic, partition_no, record_offset, ts, max(ts) OVER earlier AS latest_before
FROM ({{decoded_records}})
WHERE record_key IS NOT NULL AND ts IS NOT NULL
WINDOW earlier AS (
    PARTITION BY topic, partition_no, record_key
    ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY ts < latest_before
