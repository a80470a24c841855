-- The transaction deliveries, with their times as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', event_time) AS event_time, timezone('UTC', received_at) AS received_at)
FROM bank_transactions
