WITH candidates AS ${utc_transactions},
checks AS (
    SELECT label_is_fraud, received_at,
           unnest(['amount', 'latitude', 'longitude', 'currency', 'transaction_type', 'merchant_category'])
               AS feature,
           unnest([amount, latitude, longitude, currency_enc, type_enc, category_enc]) AS encoded,
           unnest([NULL, NULL, NULL, currency, transaction_type, merchant_category]) AS text
    FROM ${encoded_rows}
)
SELECT feature, if(text IS NULL, 'missing', 'unseen') AS reason, coalesce(text, '') AS bad_value,
       count(*) AS transactions, count(*) FILTER (label_is_fraud) AS labelled_frauds,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM checks
WHERE isfinite(encoded) IS NOT TRUE
GROUP BY ALL
