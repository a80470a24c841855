WITH candidates AS ${utc_transactions},
checks AS (
    SELECT unnest([
        ('transaction_id', coalesce(transaction_id, '') = '', seq > first_seq),
        ('user_id', coalesce(user_id, '') = '', NOT has_profile),
        ('amount', isnan(amount) IS NOT FALSE, amount <= 0 OR isinf(amount)),
        ('currency', coalesce(currency, '') = '', currency_enc IS NULL),
        ('event_time', event_time IS NULL, event_time > received_at),
        ('latitude', isnan(latitude) IS NOT FALSE, latitude NOT BETWEEN -90 AND 90),
        ('longitude', isnan(longitude) IS NOT FALSE, longitude NOT BETWEEN -180 AND 180),
        ('ip_address', coalesce(ip_address, '') = '', starts_with(ip_address, '127.')),
        ('device_fingerprint', coalesce(device_fingerprint, '') = '', device_fingerprint = 'Unknown_Device'),
        ('merchant_category', coalesce(merchant_category, '') = '', category_enc IS NULL),
        ('transaction_type', coalesce(transaction_type, '') = '', type_enc IS NULL),
        ('country', coalesce(country, '') = '',
         country NOT IN ('MA', 'FR', 'ES', 'DE', 'IT', 'US', 'GB', 'CN', 'BR'))
    ]::STRUCT(field_name VARCHAR, is_missing BOOLEAN, is_odd BOOLEAN)[], recursive := true)
    FROM (
        SELECT *, min(seq) OVER (PARTITION BY transaction_id) AS first_seq,
               user_id IN (SELECT user_id FROM stored_profiles) AS has_profile
        FROM ${encoded_rows}
    )
)
SELECT field_name, count(is_missing) AS checked, count(*) FILTER (is_missing) AS missing,
       count(*) FILTER (is_odd AND NOT is_missing) AS suspect,
       (checked - missing - suspect) / nullif(checked, 0) AS good_share
FROM unnest(['transaction_id', 'user_id', 'amount', 'currency', 'event_time', 'latitude', 'longitude',
             'ip_address', 'device_fingerprint', 'merchant_category', 'transaction_type', 'country'])
     AS fields(field_name)
LEFT JOIN checks USING (field_name)
GROUP BY field_name
