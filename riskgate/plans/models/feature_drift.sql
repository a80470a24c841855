WITH bucketed AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, received_at < baseline_end AS in_baseline,
           unnest(['currency', 'transaction_type', 'merchant_category', 'input_score', 'amount']) AS feature,
           unnest([currency, transaction_type, merchant_category,
                   CASE WHEN isfinite(input_score) THEN (floor(10 * input_score) + 0)::VARCHAR END,
                   CASE WHEN isfinite(amount) THEN
                        len([edge FOR edge IN [25, 50, 100, 200, 400, 1000] IF amount >= edge])::VARCHAR END])
               AS bucket
    FROM (SELECT *, min(received_at) OVER () + INTERVAL 14 DAYS AS baseline_end FROM ${utc_transactions})
),
counts AS (
    SELECT feature, weeks.week_start, bucket, count(*) FILTER (in_baseline) AS base,
           count(*) FILTER (bucketed.week_start = weeks.week_start) AS own
    FROM bucketed JOIN (SELECT DISTINCT feature, week_start FROM bucketed) weeks USING (feature)
    GROUP BY feature, weeks.week_start, bucket
),
shares AS (
    SELECT *, (own + 1) / sum(own + 1) OVER week AS p, (base + 1) / sum(base + 1) OVER week AS q
    FROM counts WINDOW week AS (PARTITION BY feature, week_start)
)
SELECT feature, week_start, sum(own)::BIGINT AS transactions, sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
