SELECT fraud_type, fraud_type || ' — ' || coalesce(type_name, fraud_type) AS type_label, alerts,
       alerts / sum(alerts) OVER () AS share,
       row_number() OVER (ORDER BY alerts DESC, fraud_type)::INT AS type_rank
FROM (
    SELECT stream_outcome AS fraud_type, count(*) AS alerts
    FROM ${judged_transactions} WHERE alerted GROUP BY ALL
)
LEFT JOIN fraud_types USING (fraud_type)
