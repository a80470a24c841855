-- The entries of the two capped lists, without their JSON payloads.
WITH screened AS ${screened_messages},
entries AS (
    SELECT 'transactions:live' AS list_name, 200 AS cap, first_rule AS fraud_type, * FROM screened
    UNION ALL
    SELECT 'fraud:alerts', 500, coalesce(first_rule, 'ML_DETECTED'), * FROM screened WHERE is_fraud
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY msg_offset DESC) - 1)::INT AS list_index,
       msg_offset, transaction_id AS record_id, fraud_type, rounded_forest_score AS fraud_score, is_fraud
FROM entries
QUALIFY list_index < cap
