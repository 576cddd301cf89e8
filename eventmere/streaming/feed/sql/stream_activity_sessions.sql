WITH moments AS (
    SELECT
        user_id,
        ts,
        count(*) AS events,
        count(*) FILTER (event = 'purchase') AS purchases,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS pause
    FROM event_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
),
numbered AS (
    SELECT *, sum(if(pause > 1800e6, 1, 0)) OVER so_far AS session_no
    FROM moments
    WINDOW so_far AS (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING)
)
SELECT
    user_id,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    sum(events)::BIGINT AS event_count,
    sum(purchases)::BIGINT AS purchase_count
FROM numbered
GROUP BY user_id, session_no
