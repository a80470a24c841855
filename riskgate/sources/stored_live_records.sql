-- The readable items of the live feed; the newest item has age 1.
WITH feed AS (FROM live_feed)
SELECT push_seq, age, if(list_contains(json_keys(body), 'ip_address'), 'direct', 'stream') AS source_path,
       texts['transaction_id'] AS transaction_id, texts['user_id'] AS user_id,
       numbers['amount'] AS amount, texts['currency'] AS currency,
       try_cast(texts['timestamp'] AS TIMESTAMP) AS event_time,
       numbers['latitude'] AS latitude, numbers['longitude'] AS longitude,
       texts['ip_address'] AS ip_address, texts['device_fingerprint'] AS device_fingerprint,
       texts['merchant_category'] AS merchant_category, texts['transaction_type'] AS transaction_type,
       texts['country'] AS country,
       CASE WHEN json_type(body, 'is_fraud') = 'BOOLEAN' THEN (body ->> 'is_fraud') = 'true' END AS is_fraud,
       texts['fraud_type'] AS fraud_type, numbers['fraud_score'] AS fraud_score,
       numbers['latency_ms'] AS latency_ms
FROM ${feed_objects}
