SELECT row_number() OVER (ORDER BY age)::INT AS line_no, push_seq, event_time, user_id,
       transaction_type, merchant_category, format('{:,.2f}', amount) AS amount_text, currency,
       printf('%.3f', fraud_score) AS score_text, is_fraud
FROM ${stored_live_records}
WHERE age <= 50
QUALIFY line_no <= 30
