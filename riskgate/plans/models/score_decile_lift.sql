WITH ranked AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY input_score DESC, seq) - 1) // count(*) OVER () + 1)::INT
              AS decile
    FROM bank_transactions WHERE label_is_fraud IS NOT NULL AND isfinite(input_score)
)
SELECT *, fraud_rate / nullif(sum(frauds) OVER () / sum(transactions) OVER (), 0) AS lift,
       sum(frauds) OVER (ORDER BY decile) / nullif(sum(frauds) OVER (), 0) AS captured
FROM (
    SELECT decile, count(*) AS transactions, count(*) FILTER (label_is_fraud) AS frauds,
           min(input_score) AS min_score, max(input_score) AS max_score, avg(input_score) AS mean_score,
           frauds / transactions AS fraud_rate
    FROM ranked GROUP BY decile
)
