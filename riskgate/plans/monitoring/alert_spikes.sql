WITH hours AS (
    SELECT fraud_type, date_trunc('hour', event_time) AS hour_start, count(*) AS alerts
    FROM ${stored_alerts} WHERE fraud_type IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT now.fraud_type, now.hour_start, now.alerts, coalesce(sum(past.alerts), 0)::BIGINT AS prior_alerts,
       prior_alerts / 7 AS baseline, now.alerts >= 3 AND now.alerts > 3 * baseline AS is_spike
FROM hours now
LEFT JOIN hours past ON past.fraud_type = now.fraud_type AND hour(past.hour_start) = hour(now.hour_start)
    AND now.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7
GROUP BY now.fraud_type, now.hour_start, now.alerts
