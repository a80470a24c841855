WITH fields AS (
    SELECT transaction_id, seq, amount, alerted, unnest(range(11)) AS place,
           unnest(['user_id', 'amount', 'currency', 'event_time', 'latitude', 'longitude', 'ip_address',
                   'device_fingerprint', 'merchant_category', 'transaction_type', 'country']) AS field,
           unnest([user_id, amount::VARCHAR, currency, event_time::VARCHAR, latitude::VARCHAR,
                   longitude::VARCHAR, ip_address, device_fingerprint, merchant_category,
                   transaction_type, country]) AS content
    FROM ${judged_transactions} WHERE transaction_id IS NOT NULL
),
changes AS (
    SELECT transaction_id, place, field, count(*) AS deliveries,
           min(amount) FILTER (isfinite(amount)) AS lowest_amount,
           max(amount) FILTER (isfinite(amount)) AS highest_amount,
           count(DISTINCT alerted) > 1 AS verdict_changed
    FROM fields GROUP BY ALL HAVING count(DISTINCT [content]) > 1
)
SELECT transaction_id, deliveries, string_agg(field, ',' ORDER BY place) AS changed_fields,
       lowest_amount, highest_amount, verdict_changed
FROM changes
GROUP BY ALL
