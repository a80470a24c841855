WITH rows AS (
    SELECT user_id, event_time, seq, count(*) OVER same_day AS transactions,
           coalesce(sum(amount) FILTER (isfinite(amount)) OVER same_day, 0) AS total_amount
    FROM ${utc_transactions} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW same_day AS (PARTITION BY user_id, event_time::DATE)
)
SELECT user_id, max(event_time) OVER earlier AS silent_since, event_time AS woke_at, transactions,
       total_amount, max(total_amount) OVER earlier AS earlier_peak
FROM rows
WINDOW earlier AS (PARTITION BY user_id ORDER BY event_time, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY woke_at >= silent_since + INTERVAL 14 DAYS
