WITH receives AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY worker) AS workload,
        count(deleted_at) OVER (PARTITION BY message_id) > 0 AS is_recovered
    FROM queue_receives
)
SELECT
    worker,
    regexp_extract(error_text, '^[^:]*') AS error_class,
    count(*) AS failures,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (is_recovered) AS recovered_messages,
    count(*) / max(workload) AS failure_rate
FROM receives
WHERE deleted_at IS NULL
GROUP BY 1, 2
