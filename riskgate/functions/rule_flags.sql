-- The rows of `candidates` with each rule's answer.
SELECT *,
       concat_ws(',', if(f1, 'F1', NULL), if(f2, 'F2', NULL), if(f3, 'F3', NULL), if(f4, 'F4', NULL),
                 if(f5, 'F5', NULL), if(f6, 'F6', NULL), if(f7, 'F7', NULL)) AS matched_rules,
       nullif(left(matched_rules, 2), '') AS first_rule,
       CASE WHEN f1 THEN 'F1' WHEN f2 THEN 'F2' WHEN f3_direct THEN 'F3' WHEN f4 THEN 'F4'
            WHEN f5 THEN 'F5' WHEN f6 THEN 'F6' WHEN f7 THEN 'F7' END AS first_rule_direct
FROM (
    SELECT *,
           if(isnan(amount), NULL, amount) AS known_amount,
           (known_amount > 10000 OR hour(event_time) BETWEEN 2 AND 5) IS TRUE AS f1,
           (transaction_type = 'TRANSFER' AND known_amount > 5000) IS TRUE AS f2,
           (starts_with(ip_address, '127.') OR device_fingerprint IS NULL) IS TRUE AS f3,
           (starts_with(ip_address, '127.') OR device_fingerprint = 'Unknown_Device') IS TRUE AS f3_direct,
           (transaction_type = 'PAYMENT' AND merchant_category = 'travel') IS TRUE AS f4,
           (transaction_type = 'CASH_OUT' AND known_amount > 2000) IS TRUE AS f5,
           (known_amount >= 900 AND known_amount < 1000) IS TRUE AS f6,
           (transaction_type = 'TRANSFER' AND known_amount > 3000) IS TRUE AS f7
    FROM candidates
)
