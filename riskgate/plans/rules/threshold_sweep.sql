SELECT pct::INT AS threshold_pct, count(*) FILTER (score > pct / 100) AS score_alerts,
       count(*) FILTER (score > pct / 100 AND label_is_fraud) AS score_caught,
       count(*) FILTER (score > pct / 100 OR first_rule IS NOT NULL) AS alerts,
       count(*) FILTER ((score > pct / 100 OR first_rule IS NOT NULL) AND label_is_fraud) AS caught,
       caught / nullif(alerts, 0) AS precision,
       caught / nullif(count(*) FILTER (label_is_fraud), 0) AS recall
FROM range(101) settings(pct) LEFT JOIN ${judged_transactions} ON label_is_fraud IS NOT NULL
GROUP BY pct
