WITH entries AS (
    SELECT user_id, country, ts AS signed_up_at, ts + to_hours(168) AS deadline
    FROM event_log
    WHERE event = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1
),
logins AS (
    SELECT user_id, deadline, min(ts) AS logged_in_at
    FROM entries JOIN event_log USING (user_id)
    WHERE event = 'login' AND ts >= signed_up_at AND ts < deadline
    GROUP BY ALL
),
sales AS (
    SELECT user_id, min(ts) AS purchased_at
    FROM logins JOIN event_log USING (user_id)
    WHERE event = 'purchase' AND ts >= logged_in_at AND ts < deadline
    GROUP BY ALL
)
SELECT
    country,
    count(*) AS signed_up,
    count(logged_in_at) AS logged_in,
    count(purchased_at) AS purchased,
    purchased / signed_up AS conversion
FROM entries LEFT JOIN logins USING (user_id) LEFT JOIN sales USING (user_id)
GROUP BY country
