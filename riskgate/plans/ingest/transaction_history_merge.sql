SELECT transaction_id, min(seq) OVER copies AS first_seq, seq AS last_seq,
       count(*) OVER copies AS deliveries, user_id, amount, currency, event_time,
       event_time::DATE AS event_day
FROM ${utc_transactions}
WHERE transaction_id IS NOT NULL
WINDOW copies AS (PARTITION BY transaction_id)
QUALIFY seq = max(seq) OVER copies
