WITH frauds AS (
    SELECT *, bool_or(alerted) OVER (PARTITION BY user_id ORDER BY seq) AS noticed
    FROM ${judged_transactions} WHERE label_is_fraud AND user_id IS NOT NULL
)
SELECT user_id, count(*) AS frauds, first(received_at ORDER BY seq) AS first_fraud_at,
       first(received_at ORDER BY seq) FILTER (noticed) AS detected_at,
       count(*) FILTER (NOT noticed) AS frauds_lost,
       coalesce(sum(amount) FILTER (NOT noticed AND isfinite(amount)), 0) AS amount_lost
FROM frauds
GROUP BY user_id
