-- The direct path's alerts. Latency is the sender's alone: the processing time to add varies.
SELECT seq, md5(concat_ws(':', 'alert', seq, transaction_id))::UUID::VARCHAR AS alert_id, user_id,
       known_amount AS amount, currency, coalesce(direct_type, 'ML_DETECTED') AS fraud_type,
       rounded_score AS fraud_score, country, event_time,
       if(isnan(latency_ms), NULL, latency_ms) AS latency_ms
FROM ${judged_transactions}
WHERE direct_alerted
