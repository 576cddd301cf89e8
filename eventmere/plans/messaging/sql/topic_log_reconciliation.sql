WITH copies AS (
    SELECT event, user_id, item_id, ts_text, true AS in_log FROM ({{decoded_lines}}) WHERE is_valid
    UNION ALL
    SELECT event, user_id, item_id, ts_text, false FROM ({{decoded_records}}) WHERE is_valid
)
SELECT
    event,
    user_id,
    item_id,
    ts_text AS ts,
    count(*) FILTER (in_log) AS log_count,
    count(*) FILTER (NOT in_log) AS topic_count,
    CASE
        WHEN topic_count = 0 THEN 'unpublished'
        WHEN log_count = 0 THEN 'not_in_log'
        WHEN topic_count > log_count THEN 'extra_copies'
        ELSE 'fewer_copies'
    END AS status
FROM copies
GROUP BY event, user_id, item_id, ts_text
HAVING log_count <> topic_count
