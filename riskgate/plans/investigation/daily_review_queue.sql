WITH per_user AS (
    SELECT received_at::DATE AS arrival_day, seq, user_id, ((len(matched_rules) + 1) // 3)::INT AS rule_hits,
           coalesce(score, 0) AS fraud_score
    FROM ${judged_transactions} WHERE alerted AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arrival_day, user_id
                               ORDER BY rule_hits DESC, fraud_score DESC, seq) = 1
)
SELECT arrival_day,
       row_number() OVER (PARTITION BY arrival_day ORDER BY rule_hits DESC, fraud_score DESC, seq)::INT
           AS queue_rank,
       seq, user_id, rule_hits, fraud_score
FROM per_user
QUALIFY queue_rank <= 50
