SELECT fraud_type, fraud_type || ' — ' || coalesce(type_name, fraud_type) AS type_label,
       alerts, alerts / sum(alerts) OVER () AS share, recent_alerts,
       coalesce(recent_alerts / nullif(sum(recent_alerts) OVER (), 0), 0) AS recent_share,
       row_number() OVER (ORDER BY recent_alerts DESC, fraud_type)::INT AS recent_rank
FROM (
    SELECT fraud_type, count(*) AS alerts, count(*) FILTER (age <= 100) AS recent_alerts
    FROM ${stored_alerts} WHERE fraud_type IS NOT NULL GROUP BY fraud_type
)
LEFT JOIN fraud_types USING (fraud_type)
