WITH codes AS (SELECT 'F' || number AS code FROM range(1, 8) numbers(number)),
matches AS (SELECT matched_rules, count(*) AS n FROM ${judged_transactions} GROUP BY ALL)
SELECT a.code AS rule_a, b.code AS rule_b,
       coalesce(sum(n) FILTER (contains(matched_rules, a.code)), 0)::BIGINT AS hits_a,
       coalesce(sum(n) FILTER (contains(matched_rules, b.code)), 0)::BIGINT AS hits_b,
       (hits_a + hits_b - coalesce(sum(n), 0))::BIGINT AS hits_both, hits_both / sum(n) AS overlap
FROM codes a JOIN codes b ON a.code < b.code
LEFT JOIN matches ON contains(matched_rules, a.code) OR contains(matched_rules, b.code)
GROUP BY a.code, b.code
