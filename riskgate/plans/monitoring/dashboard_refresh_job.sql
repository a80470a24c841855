WITH alerts AS (FROM ${stored_alerts} WHERE age <= 100)
SELECT *, if(total_transactions > 0, 100 * total_frauds / total_transactions, 0) AS fraud_rate_pct,
       (SELECT count(*) FROM alerts) AS alerts_read,
       (SELECT count(*) FROM ${stored_live_records} WHERE age <= 50) AS live_read,
       (SELECT coalesce(avg(fraud_score), 0) FROM alerts) AS mean_alert_score,
       (SELECT count(*) FROM alerts WHERE passes_filter) AS alerts_matching
FROM ${stored_totals}
