WITH candidates AS (FROM bank_transactions)
SELECT seq, if(isfinite(amount), amount, NULL) AS amount, if(isfinite(latitude), latitude, NULL) AS latitude,
       if(isfinite(longitude), longitude, NULL) AS longitude, currency_enc, type_enc, category_enc,
       features IS NOT NULL AS scorable
FROM ${encoded_rows}
