SELECT received_at::DATE AS arrival_day,
       if(direct_flag, coalesce(direct_type, 'ML_DETECTED'), 'NONE') AS outcome,
       count(*) AS transactions, 0::DOUBLE AS top_score
FROM ${judged_transactions}
GROUP BY arrival_day, outcome
