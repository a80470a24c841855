SELECT *, transactions / sum(transactions) OVER (PARTITION BY labelled_type) AS share
FROM (
    SELECT CASE WHEN label_is_fraud THEN coalesce(nullif(label_fraud_type, ''), 'UNTYPED')
                WHEN NOT label_is_fraud THEN 'GENUINE' ELSE 'UNLABELLED' END AS labelled_type,
           stream_outcome AS raised_type, count(*) AS transactions
    FROM ${judged_transactions} GROUP BY ALL
)
