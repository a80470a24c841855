WITH candidates AS (FROM bank_transactions WHERE label_is_fraud IS NOT NULL AND isfinite(input_score)),
scores AS (
    SELECT label_is_fraud AS fraud, unnest(['sender', 'forest']) AS scorer,
           unnest([input_score, forest_score]) AS score
    FROM candidates JOIN ${forest_answers} USING (seq)
),
ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank,
           avg(fraud::INT) OVER (PARTITION BY scorer ORDER BY score DESC) AS precision_here
    FROM scores WINDOW upward AS (PARTITION BY scorer ORDER BY score)
)
SELECT scorer, count(*) FILTER (fraud) AS frauds, count(*) FILTER (NOT fraud) AS genuine,
       (sum(mid_rank) FILTER (fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * genuine, 0) AS roc_auc,
       if(genuine > 0, avg(precision_here) FILTER (fraud), NULL) AS average_precision
FROM (VALUES ('sender'), ('forest')) scorers(scorer) LEFT JOIN ranked USING (scorer)
GROUP BY scorer
