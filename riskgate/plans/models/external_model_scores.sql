WITH candidates AS (FROM bank_transactions)
SELECT seq, coalesce(1 / (1 + exp(-z)), 0) AS fraud_score, z IS NULL AS used_fallback
FROM (
    SELECT seq, CASE WHEN features IS NOT NULL AND amount > 0
                     THEN ln(amount) - 7 - 0.01 * latitude + 0.002 * longitude
                          + 0.1 * currency_enc + 0.2 * type_enc + 0.05 * category_enc END AS z
    FROM ${encoded_rows}
)
