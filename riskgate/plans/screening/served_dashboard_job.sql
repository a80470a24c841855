WITH screened AS (
    SELECT *, is_fraud AND row_number() OVER (PARTITION BY is_fraud ORDER BY msg_offset DESC) <= 100 AS is_read
    FROM ${screened_messages}
)
SELECT count(*) AS total_transactions, count(*) FILTER (is_fraud) AS total_frauds,
       if(total_transactions > 0, 100 * total_frauds / total_transactions, 0) AS fraud_rate_pct,
       count(*) FILTER (is_read) AS alerts_read, least(total_transactions, 50) AS live_read,
       coalesce(avg(rounded_forest_score) FILTER (is_read), 0) AS mean_alert_score,
       count(first_rule) FILTER (is_read AND rounded_forest_score >= 0.7::DOUBLE) AS alerts_matching
FROM screened
