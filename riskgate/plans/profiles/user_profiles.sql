WITH rows AS (
    SELECT *, max(received_at) OVER () AS created_at,
           CASE WHEN isfinite(amount) THEN round(amount * 100)::HUGEINT END AS cents
    FROM ${utc_transactions}
),
favourites AS (
    SELECT user_id, trait, list(value ORDER BY uses DESC, value) AS ranked
    FROM (
        SELECT user_id, trait, value, count(*) AS uses
        FROM rows UNPIVOT (value FOR trait IN (country, device_fingerprint, merchant_category))
        GROUP BY ALL
    )
    GROUP BY ALL
),
users AS (
    SELECT user_id, created_at, count(cents) AS n, sum(cents) AS total, sum(cents * cents) AS squares,
           count(*) AS total_transactions, min(event_time) AS first_seen,
           count(*) FILTER (transaction_type = 'CASH_OUT' AND event_time <= created_at
                            AND event_time > created_at - INTERVAL 30 DAYS) AS refund_count_30d
    FROM rows WHERE user_id IS NOT NULL GROUP BY user_id, created_at
)
SELECT users.user_id, sign(total) * ((2 * abs(total) + n) // nullif(2 * n, 0)) / 100 AS avg_amount,
       -- With r the whole part of twice the deviation, the deviation rounds to (r + 1) // 2.
       (floor(sqrt(4 * (n * squares - total * total) // nullif(n * (n - 1), 0)))::HUGEINT + 1) // 2 / 100
           AS std_amount,
       country.ranked[1] AS usual_country, device.ranked[1] AS usual_device,
       coalesce(array_to_string(category.ranked[:3], ','), '') AS usual_categories, total_transactions,
       (created_at::DATE - first_seen::DATE)::INT AS account_age_days, refund_count_30d, created_at
FROM users
LEFT JOIN favourites country ON country.user_id = users.user_id AND country.trait = 'country'
LEFT JOIN favourites device ON device.user_id = users.user_id AND device.trait = 'device_fingerprint'
LEFT JOIN favourites category ON category.user_id = users.user_id AND category.trait = 'merchant_category'
