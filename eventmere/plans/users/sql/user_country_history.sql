WITH stated AS (
    SELECT user_id, ts, arg_max(country, seq) AS country
    FROM event_log
    WHERE event = 'signup' AND country <> '' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT * FROM stated
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT
    user_id,
    row_number() OVER history AS version_no,
    country,
    ts AS valid_from,
    lead(ts) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY user_id ORDER BY ts)
