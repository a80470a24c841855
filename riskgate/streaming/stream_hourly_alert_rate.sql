SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS transactions,
       count(*) FILTER (alerted) AS alerts, 100 * alerts / transactions AS alert_rate_pct
FROM ${judged_transactions}
WHERE event_time IS NOT NULL
GROUP BY hour_start
