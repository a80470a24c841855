-- The readable items of the alert feed; the newest item has age 1.
WITH feed AS (FROM alert_feed)
SELECT push_seq, age, texts['alert_id'] AS alert_id, texts['user_id'] AS user_id,
       numbers['amount'] AS amount, texts['currency'] AS currency, texts['fraud_type'] AS fraud_type,
       numbers['fraud_score'] AS fraud_score, texts['country'] AS country,
       try_cast(texts['timestamp'] AS TIMESTAMP) AS event_time, numbers['latency_ms'] AS latency_ms,
       fraud_score >= 0.7::DOUBLE AND coalesce(fraud_type, 'F1') SIMILAR TO 'F[1-7]' AS passes_filter
FROM ${feed_objects}
