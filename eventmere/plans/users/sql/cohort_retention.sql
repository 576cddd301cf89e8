WITH members AS (
    SELECT user_id, date_trunc('week', min(ts))::DATE AS cohort_week
    FROM event_log
    WHERE event = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT
    cohort_week,
    ((ts::DATE - cohort_week) // 7)::INTEGER AS week_no,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_size AS retention
FROM event_log JOIN members USING (user_id) JOIN sizes USING (cohort_week)
WHERE event IN ('login', 'purchase') AND ts::DATE >= cohort_week
GROUP BY 1, 2, 3
