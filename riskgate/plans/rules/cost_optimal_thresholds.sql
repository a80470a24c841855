WITH trials AS (
    SELECT *, (first_rule IS NOT NULL OR score > pct / 100) IS TRUE AS would_alert,
           if(label_is_fraud AND amount > 0 AND isfinite(amount), round(amount * 100), 0) AS lost_cents
    FROM (SELECT *, unnest(range(101)) AS pct FROM ${judged_transactions})
    WHERE label_is_fraud IS NOT NULL AND transaction_type IS NOT NULL AND currency IS NOT NULL
)
SELECT transaction_type, currency, pct::INT AS threshold_pct, count(*) FILTER (would_alert) AS alerts,
       sum(if(would_alert, 0, lost_cents)) / 100 AS missed_amount,
       sum(if(would_alert, 2500, lost_cents)) / 100 AS total_cost
FROM trials
GROUP BY transaction_type, currency, pct
QUALIFY row_number() OVER (PARTITION BY transaction_type, currency ORDER BY total_cost, pct DESC) = 1
