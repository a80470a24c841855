WITH records AS (
    SELECT 'stream' AS source_path, msg_offset AS arrival_no, broker_time AS arrived, transaction_id,
           is_fraud, first_rule AS fraud_type
    FROM ${screened_messages}
    UNION ALL
    SELECT 'direct', seq, received_at, transaction_id, is_fraud, fraud_type
    FROM ${direct_screening_job} JOIN (SELECT seq, received_at FROM ${utc_transactions}) USING (seq)
),
aged AS (
    SELECT *, row_number() OVER (ORDER BY arrived DESC, source_path DESC, arrival_no DESC) - 1 AS age,
           row_number() OVER (PARTITION BY is_fraud ORDER BY arrived DESC, source_path DESC, arrival_no DESC) - 1
               AS alert_age
    FROM records
)
SELECT source_path, arrival_no, transaction_id,
       if(is_fraud, coalesce(fraud_type, 'ML_DETECTED'), NULL) AS alert_type,
       if(age < 200, age, NULL)::INT AS live_index,
       if(is_fraud AND alert_age < 500, alert_age, NULL)::INT AS alert_index,
       count(*) OVER () AS total_transactions, count(*) FILTER (is_fraud) OVER () AS total_frauds
FROM aged
