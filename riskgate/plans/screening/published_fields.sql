-- What each published message holds, in the order in which it is written.
WITH candidates AS ${utc_transactions}
SELECT seq, transaction_id, user_id, if(isfinite(amount), amount, NULL) AS amount, currency,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp, country, merchant_category,
       transaction_type, ip_address, device_fingerprint,
       if(isfinite(latitude), latitude, NULL) AS latitude,
       if(isfinite(longitude), longitude, NULL) AS longitude,
       label_is_fraud AS is_fraud, label_fraud_type AS fraud_type, rounded_forest_score AS fraud_score
FROM candidates JOIN ${forest_answers} USING (seq)
