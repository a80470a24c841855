SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, merchant_category)::INT AS category_rank,
       merchant_category, count(*) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM bank_transactions
WHERE user_id IS NOT NULL AND merchant_category IS NOT NULL
GROUP BY user_id, merchant_category
QUALIFY category_rank <= 3
