-- The stored forest's score for each row of `candidates`.
SELECT seq, coalesce(mean_leaf, 0) AS forest_score, mean_leaf IS NULL AS used_fallback,
       round(forest_score::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS rounded_forest_score
FROM candidates
LEFT JOIN (SELECT seq, avg(prob) AS mean_leaf FROM ${forest_steps} WHERE is_leaf GROUP BY seq) USING (seq)
