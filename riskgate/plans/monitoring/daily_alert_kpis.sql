SELECT *, 100 * sum(alerts) OVER week / sum(transactions) OVER week AS week_rate_pct
FROM (
    SELECT event_time::DATE AS event_day, count(*) AS transactions, count(*) FILTER (alerted) AS alerts,
           count(DISTINCT user_id) FILTER (alerted) AS alerted_users,
           100 * alerts / transactions AS alert_rate_pct,
           coalesce(avg(score) FILTER (alerted AND isfinite(score)), 0) AS mean_alert_score
    FROM ${judged_transactions} WHERE event_time IS NOT NULL GROUP BY event_day
)
WINDOW week AS (ORDER BY event_day RANGE INTERVAL 6 DAYS PRECEDING)
