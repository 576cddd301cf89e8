SELECT
    'signups' AS table_name,
    count(*) AS row_count,
    count(DISTINCT user_id) AS unique_users,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    NULL::DOUBLE AS total_amount
FROM signups
UNION ALL
SELECT 'purchases', count(*), count(DISTINCT user_id), min(ts), max(ts), sum(amount)::DOUBLE
FROM purchases
