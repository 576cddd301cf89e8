SELECT
    signup.seq AS signup_seq,
    purchase.seq AS purchase_seq,
    user_id,
    signup.country,
    purchase.amount,
    (epoch_us(purchase.ts) - epoch_us(signup.ts)) / 1e6 AS delay_seconds
FROM event_log AS signup JOIN event_log AS purchase USING (user_id)
WHERE signup.event = 'signup'
    AND purchase.event = 'purchase'
    AND delay_seconds >= 0
    AND delay_seconds < 3600
