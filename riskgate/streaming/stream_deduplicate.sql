SELECT seq, transaction_id, user_id, amount, currency, event_time
FROM ${utc_transactions}
QUALIFY transaction_id IS NULL OR seq = min(seq) OVER (PARTITION BY transaction_id)
