WITH winners AS (
    SELECT user_id, country, email, ts
    FROM event_log
    WHERE event = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) = 1
),
changes AS (
    SELECT winners.*, if(signups.user_id IS NULL, 'inserted', 'updated') AS action
    FROM winners LEFT JOIN signups ON winners.user_id = signups.user_id
    WHERE signups.ts IS NULL OR winners.ts > signups.ts
)
SELECT * FROM changes
UNION ALL
SELECT *, 'unchanged' FROM signups ANTI JOIN changes USING (user_id)
