WITH candidates AS ${utc_transactions}
SELECT seq, transaction_id, user_id, known_amount AS amount, currency, event_time,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude, ip_address,
       device_fingerprint, merchant_category, transaction_type, country,
       direct_flag OR rounded_forest_score >= 0.7::DOUBLE AS is_fraud, direct_type AS fraud_type,
       rounded_forest_score AS fraud_score, if(isnan(latency_ms), NULL, latency_ms) AS latency_ms
FROM ${judged_transactions} JOIN ${forest_answers} USING (seq)
