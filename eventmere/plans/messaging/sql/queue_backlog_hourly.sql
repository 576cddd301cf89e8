WITH sent AS (SELECT DISTINCT message_id, sent_at FROM queue_messages),
stays AS (
    SELECT
        sent_at,
        list_sort(list(received_at) FILTER (deleted_at IS NULL))[3] AS third_failure,
        least(min(deleted_at), third_failure) AS left_at
    FROM sent LEFT JOIN queue_receives USING (message_id)
    GROUP BY message_id, sent_at
),
changes AS (
    SELECT date_trunc('hour', sent_at) AS hour_start, 1 AS step FROM stays
    UNION ALL
    SELECT date_trunc('hour', greatest(left_at, sent_at)), -1 FROM stays WHERE left_at IS NOT NULL
)
SELECT
    hour_start,
    count(*) FILTER (step = 1) AS entered,
    count(*) FILTER (step = -1) AS departed,
    (sum(sum(step)) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM changes
GROUP BY hour_start
