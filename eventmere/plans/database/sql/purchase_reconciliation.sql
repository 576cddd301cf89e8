WITH logged AS (
    SELECT user_id, item_id, ts, count(*) AS copies, sum(amount) AS amount
    FROM event_log
    WHERE event = 'purchase'
    GROUP BY ALL
),
booked AS (
    SELECT user_id, item_id, ts, count(*) AS copies, sum(amount) AS amount
    FROM purchases
    GROUP BY ALL
)
SELECT
    coalesce(logged.user_id, booked.user_id) AS user_id,
    coalesce(logged.item_id, booked.item_id) AS item_id,
    coalesce(logged.ts, booked.ts) AS ts,
    coalesce(logged.copies, 0) AS log_rows,
    coalesce(booked.copies, 0) AS table_rows,
    logged.amount::DOUBLE AS log_amount,
    booked.amount::DOUBLE AS table_amount,
    CASE
        WHEN table_rows = 0 THEN 'log_only'
        WHEN log_rows = 0 THEN 'table_only'
        WHEN log_rows <> table_rows THEN 'count_differs'
        WHEN logged.amount IS DISTINCT FROM booked.amount THEN 'amount_differs'
    END AS status
FROM logged FULL JOIN booked
    ON logged.user_id IS NOT DISTINCT FROM booked.user_id
    AND logged.item_id IS NOT DISTINCT FROM booked.item_id
    AND logged.ts IS NOT DISTINCT FROM booked.ts
WHERE status IS NOT NULL
