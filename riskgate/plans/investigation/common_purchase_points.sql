WITH purchases AS (
    SELECT *, min(event_time) FILTER (label_is_fraud) OVER (PARTITION BY user_id) AS defrauded_at
    FROM ${utc_transactions} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_time < coalesce(defrauded_at, 'infinity')
),
outlets AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, country, merchant_category,
           count(DISTINCT user_id) AS customers,
           count(DISTINCT user_id) FILTER (defrauded_at <= event_time + INTERVAL 14 DAYS) AS victims
    FROM purchases WHERE country IS NOT NULL AND merchant_category IS NOT NULL GROUP BY ALL
)
SELECT *, victims / customers / (sum(victims) OVER week / sum(customers) OVER week) AS lift
FROM outlets
WINDOW week AS (PARTITION BY week_start)
QUALIFY victims >= 3
