SELECT msg_offset, transaction_id, user_id, amount, currency, country, transaction_type,
       merchant_category, matched_rules, forest_score AS fraud_score, is_fraud, event_time
FROM ${screened_messages}
