WITH candidates AS (FROM bank_transactions)
SELECT seq, avg(prob) FILTER (is_leaf) AS fraud_score, avg(prob) FILTER (is_root) AS base_score,
       sum(if(credited = 0, credit, 0)) / count(*) FILTER (is_root) AS amount_effect,
       sum(if(credited = 1, credit, 0)) / count(*) FILTER (is_root) AS latitude_effect,
       sum(if(credited = 2, credit, 0)) / count(*) FILTER (is_root) AS longitude_effect,
       sum(if(credited = 3, credit, 0)) / count(*) FILTER (is_root) AS currency_effect,
       sum(if(credited = 4, credit, 0)) / count(*) FILTER (is_root) AS type_effect,
       sum(if(credited = 5, credit, 0)) / count(*) FILTER (is_root) AS category_effect,
       CASE greatest(amount_effect, latitude_effect, longitude_effect,
                     currency_effect, type_effect, category_effect)
           WHEN amount_effect THEN 'amount' WHEN latitude_effect THEN 'latitude'
           WHEN longitude_effect THEN 'longitude' WHEN currency_effect THEN 'currency'
           WHEN type_effect THEN 'transaction_type' ELSE 'merchant_category' END AS top_feature
FROM ${forest_steps}
GROUP BY seq
HAVING fraud_score > 0.7::DOUBLE
