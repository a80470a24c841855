SELECT msg_offset, transaction_id AS alert_id, user_id, amount, currency, first_rule AS fraud_type,
       rounded_forest_score AS fraud_score, country, event_time, 0::DOUBLE AS latency_ms
FROM ${screened_messages}
WHERE first_rule IS NOT NULL AND forest_score <= 0.7::DOUBLE
