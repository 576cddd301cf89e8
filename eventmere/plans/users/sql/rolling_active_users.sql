WITH visits AS (
    SELECT DISTINCT user_id, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM event_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
dates AS (SELECT DISTINCT day AS activity_date FROM visits)
SELECT
    activity_date,
    count(*) FILTER (day = activity_date) AS daily_users,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(*) FILTER (first_day = activity_date) AS new_users
FROM dates JOIN visits ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
