WITH records AS MATERIALIZED (
    SELECT seq, is_fraud, fraud_type, fraud_score, dense_rank() OVER (ORDER BY fortnight) AS first_seen
    FROM ${direct_screening_job} JOIN (
        SELECT seq, (epoch_us(received_at) - min(epoch_us(received_at)) OVER ()) // 1209600000000 AS fortnight
        FROM bank_transactions
    ) USING (seq)
),
seen AS (
    SELECT *, is_fraud AND row_number() OVER (PARTITION BY refresh_no, is_fraud ORDER BY seq DESC) <= 100
               AS is_read
    FROM (SELECT 0 AS refresh_no UNION SELECT first_seen::INT FROM records)
    LEFT JOIN records ON first_seen <= refresh_no
)
SELECT refresh_no, count(seq) AS total_transactions, count(*) FILTER (is_fraud) AS total_frauds,
       if(total_transactions > 0, 100 * total_frauds / total_transactions, 0) AS fraud_rate_pct,
       count(*) FILTER (is_read) AS alerts_read, least(total_transactions, 50) AS live_read,
       coalesce(avg(fraud_score) FILTER (is_read), 0) AS mean_alert_score,
       count(*) FILTER (is_read AND fraud_score >= 0.7::DOUBLE AND fraud_type SIMILAR TO 'F[1-7]')
           AS alerts_matching
FROM seen
GROUP BY refresh_no
