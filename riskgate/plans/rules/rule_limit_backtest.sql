WITH settings AS (
    SELECT rule_code, original, unnest(range(50, 151, 10))::INT AS limit_pct
    FROM (VALUES ('F1', 10000), ('F2', 5000), ('F5', 2000), ('F7', 3000)) limits(rule_code, original)
),
trials AS (
    SELECT rule_code, limit_pct, original * limit_pct // 100 AS amount_limit, alerted, label_is_fraud,
           by_score OR matched_rules NOT IN ('', rule_code)
           OR CASE rule_code
                  WHEN 'F1' THEN known_amount > amount_limit OR hour(event_time) BETWEEN 2 AND 5
                  WHEN 'F5' THEN known_amount > amount_limit AND transaction_type = 'CASH_OUT'
                  ELSE known_amount > amount_limit AND transaction_type = 'TRANSFER' END AS would_alert
    FROM settings LEFT JOIN ${judged_transactions} ON true
)
SELECT rule_code, limit_pct, amount_limit, count(*) FILTER (would_alert) AS alerts,
       count(*) FILTER (would_alert AND label_is_fraud) AS caught,
       alerts - count(*) FILTER (alerted) AS extra_alerts,
       caught - count(*) FILTER (alerted AND label_is_fraud) AS extra_caught
FROM trials
GROUP BY rule_code, limit_pct, amount_limit
