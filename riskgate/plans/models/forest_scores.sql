WITH candidates AS (FROM bank_transactions)
SELECT seq, forest_score AS fraud_score, used_fallback, forest_score > 0.7::DOUBLE AS flagged
FROM ${forest_answers}
