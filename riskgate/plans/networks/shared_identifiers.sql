WITH uses AS (
    SELECT 'device' AS kind, device_fingerprint AS identifier_text, * FROM ${utc_transactions}
    WHERE lower(device_fingerprint) NOT IN ('', 'unknown_device')
    UNION ALL
    SELECT 'ip', ip_address, * FROM ${utc_transactions} WHERE ip_address <> ''
)
SELECT kind, identifier_text, count(DISTINCT user_id) AS user_count, count(*) AS transactions,
       count(DISTINCT user_id) FILTER (label_is_fraud) AS fraud_users,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM uses
WHERE user_id IS NOT NULL
GROUP BY kind, identifier_text
HAVING user_count > 1
