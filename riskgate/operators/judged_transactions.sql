-- Every delivery with its rules, and both policies' verdicts on the sender's score.
WITH candidates AS ${utc_transactions}
SELECT *,
       if(isnan(input_score), NULL, input_score) AS score,
       coalesce(round(try_cast(score::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE, score) AS rounded_score,
       (score > 0.7::DOUBLE) IS TRUE AS by_score,
       first_rule IS NOT NULL OR by_score AS alerted,
       if(alerted, coalesce(first_rule, 'ML_DETECTED'), 'NONE') AS stream_outcome,
       coalesce(nullif(label_fraud_type, ''), first_rule_direct) AS direct_type,
       label_is_fraud IS TRUE
           OR (first_rule_direct IS NOT NULL AND coalesce(label_fraud_type, '') = '') AS direct_flag,
       direct_flag OR (rounded_score >= 0.7::DOUBLE) IS TRUE AS direct_alerted
FROM ${rule_flags}
