WITH counts AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS arrivals
    FROM event_log
    GROUP BY 1
),
hours AS (
    SELECT unnest(
        generate_series(min(hour_start) + to_hours(168), max(hour_start), to_hours(1))
    ) AS hour_start
    FROM counts
),
compared AS (SELECT hour_start, unnest(range(8)) AS days_back FROM hours)
SELECT
    compared.hour_start,
    max(coalesce(arrivals, 0)) FILTER (days_back = 0) AS event_count,
    quantile_disc(coalesce(arrivals, 0), 0.5) FILTER (days_back > 0) AS baseline,
    CASE
        WHEN event_count > 3 * baseline THEN 'spike'
        WHEN baseline > 3 * event_count THEN 'drop'
        ELSE 'normal'
    END AS flag
FROM compared
LEFT JOIN counts ON counts.hour_start = compared.hour_start - to_hours(24 * days_back)
GROUP BY compared.hour_start
