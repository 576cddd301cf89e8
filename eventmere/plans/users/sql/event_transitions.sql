WITH steps AS (
    SELECT
        event AS from_event,
        lead(event) OVER history AS to_event,
        epoch_us(lead(ts) OVER history) - epoch_us(ts) AS gap
    FROM event_log
    WHERE event IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT
    from_event,
    to_event,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share,
    sum(gap)::DOUBLE / count(*) / 1e6 AS mean_gap_seconds
FROM steps
WHERE to_event IS NOT NULL
GROUP BY from_event, to_event
