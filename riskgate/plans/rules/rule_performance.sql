WITH labelled AS (
    SELECT label_is_fraud AS fraud, [f1, f2, f3, f4, f5, f6, f7, by_score, alerted] AS fired,
           list_sum(fired[:8]::INT[]) = 1 AS sole
    FROM ${judged_transactions} WHERE label_is_fraud IS NOT NULL
)
SELECT ['F1', 'F2', 'F3', 'F4', 'F5', 'F6', 'F7', 'SCORE', 'ANY'][number] AS detector,
       count(fraud) AS hits, count(*) FILTER (fraud) AS caught, count(*) FILTER (sole) AS sole_hits,
       count(*) FILTER (sole AND fraud) AS sole_caught, caught / nullif(hits, 0) AS precision,
       count(*) FILTER (fraud) / (SELECT nullif(count(*), 0) FROM labelled WHERE fraud) AS recall
FROM range(1, 10) detectors(number) LEFT JOIN labelled ON fired[number]
GROUP BY number
