SELECT feature, class_value,
       (row_number() OVER (PARTITION BY feature ORDER BY class_value) - 1)::INT AS class_code,
       count(*) AS transactions
FROM bank_transactions UNPIVOT (class_value FOR feature IN (currency, transaction_type, merchant_category))
GROUP BY feature, class_value
