SELECT stream_outcome, if(direct_alerted, coalesce(direct_type, 'ML_DETECTED'), 'NONE') AS direct_outcome,
       count(*) AS transactions
FROM ${judged_transactions}
GROUP BY ALL
