SELECT grouping(country, transaction_type, merchant_category)::INT AS rolled_up,
       country, transaction_type, merchant_category, count(*) AS transactions,
       count(*) FILTER (alerted) AS alerts, 100 * alerts / transactions AS alert_rate_pct,
       coalesce(sum(amount) FILTER (alerted AND isfinite(amount)), 0) AS alerted_amount
FROM ${judged_transactions}
GROUP BY CUBE (country, transaction_type, merchant_category)
HAVING count(*) > 0
