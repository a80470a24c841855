-- The direct path's published entries and totals, without their JSON payloads.
WITH screened AS ${direct_screening_job},
entries AS (
    SELECT 'transactions:live' AS list_name, 200 AS cap, fraud_type AS shown_type, * FROM screened
    UNION ALL
    SELECT 'fraud:alerts', 500, coalesce(fraud_type, 'ML_DETECTED'), * FROM screened WHERE is_fraud
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY seq DESC) - 1)::INT AS list_index,
       seq, transaction_id, shown_type AS fraud_type, fraud_score, is_fraud,
       count(*) OVER (PARTITION BY list_name) AS list_total,
       (SELECT timezone('UTC', max(received_at)) FROM bank_transactions) AS last_update
FROM entries
QUALIFY list_index < cap
