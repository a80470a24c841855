SELECT seq, transaction_id AS alert_id, user_id, known_amount AS amount, currency,
       stream_outcome AS fraud_type, rounded_score AS fraud_score, country, event_time, 0::DOUBLE AS latency_ms
FROM ${judged_transactions}
WHERE alerted
