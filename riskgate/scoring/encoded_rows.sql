-- The rows of `candidates` with their three codes, and the six features if all are usable.
SELECT rows.*, c.class_code AS currency_enc, t.class_code AS type_enc, m.class_code AS category_enc,
       CASE WHEN isfinite(amount) AND isfinite(latitude) AND isfinite(longitude)
                 AND currency_enc + type_enc + category_enc IS NOT NULL
            THEN [amount, latitude, longitude, currency_enc, type_enc, category_enc] END AS features
FROM candidates AS rows
LEFT JOIN encoder_classes c ON c.feature = 'currency' AND c.class_value = currency
LEFT JOIN encoder_classes t ON t.feature = 'transaction_type' AND t.class_value = transaction_type
LEFT JOIN encoder_classes m ON m.feature = 'merchant_category' AND m.class_value = merchant_category
