SELECT row_number() OVER (ORDER BY age)::INT AS line_no, push_seq, event_time, user_id, fraud_type,
       printf('%.3f', fraud_score) AS score_text, format('{:,.2f}', amount) AS amount_text,
       currency, country
FROM ${stored_alerts}
WHERE age <= 100 AND passes_filter
QUALIFY line_no <= 50
