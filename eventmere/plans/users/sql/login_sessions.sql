WITH counted AS (
    SELECT
        *,
        (sum(if(event = 'purchase', 1, 0)) OVER from_here)::BIGINT AS purchases,
        sum(if(event = 'purchase', coalesce(amount, 0), 0)) OVER from_here AS spent
    FROM event_log
    WHERE event IN ('login', 'purchase', 'logout') AND user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW from_here AS (PARTITION BY user_id ORDER BY ts DESC, seq DESC ROWS UNBOUNDED PRECEDING)
)
SELECT
    seq AS login_seq,
    user_id,
    ts AS started_at,
    lead(ts) OVER history AS ended_at,
    lead(event, 1, 'open') OVER history AS end_reason,
    purchases - lead(purchases, 1, 0) OVER history AS purchase_count,
    (spent - lead(spent, 1, 0) OVER history)::DOUBLE AS total_amount
FROM counted
WHERE event <> 'purchase'
WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY event = 'login'
