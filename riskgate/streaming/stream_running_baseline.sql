SELECT seq, count(*) OVER earlier AS prior_count, avg(amount) OVER earlier AS prior_mean,
       stddev_samp(amount) OVER earlier * (min(amount) OVER earlier < max(amount) OVER earlier)::INT AS prior_std,
       (prior_count >= 5 AND prior_std > 0 AND amount - prior_mean > 3 * prior_std) IS TRUE AS is_spike
FROM bank_transactions
WHERE user_id IS NOT NULL AND isfinite(amount)
WINDOW earlier AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
