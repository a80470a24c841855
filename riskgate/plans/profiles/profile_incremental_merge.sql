WITH parts AS (
    SELECT user_id, false AS is_new, total_transactions AS n, avg_amount AS mean,
           if(total_transactions = 1, 0, std_amount) AS deviation
    FROM stored_profiles WHERE total_transactions >= 1 AND isfinite(avg_amount) AND isfinite(deviation)
    UNION ALL
    SELECT user_id, true, 1, amount, 0 FROM bank_transactions WHERE isfinite(amount)
),
centred AS (
    SELECT *, sum(n * mean) OVER own / sum(n) OVER own AS centre
    FROM parts WINDOW own AS (PARTITION BY user_id)
)
SELECT user_id, count(*) FILTER (is_new) AS new_transactions,
       coalesce(sum(n), 0)::BIGINT AS total_transactions, max(centre) AS avg_amount,
       sqrt(sum((n - 1) * deviation ^ 2 + n * (mean - centre) ^ 2) / nullif(sum(n) - 1, 0)) AS std_amount
FROM (SELECT user_id FROM stored_profiles UNION SELECT user_id FROM bank_transactions)
LEFT JOIN centred USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
