SELECT
    event,
    coalesce(event IN ('signup', 'login', 'purchase', 'logout'), false) AS is_known,
    count(*) AS row_count,
    count(*) - count(user_id) AS missing_user,
    count(*) - count(ts) AS missing_ts,
    count(*) FILTER (
        event = 'signup' AND (coalesce(country, '') = '' OR coalesce(email, '') = '')
        OR event = 'purchase' AND (coalesce(item_id, '') = '' OR amount IS NULL)
    ) AS missing_fields,
    count(*) FILTER (NOT regexp_full_match(country, '[A-Z]{2}')) AS bad_country,
    count(*) FILTER (ts > received_at) AS future_ts,
    count(*) - count(DISTINCT (user_id, country, email, item_id, amount, ts)) AS repeats
FROM event_log
GROUP BY event
