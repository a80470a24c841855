WITH labelled AS (
    SELECT label_is_fraud AS fraud,
           CASE WHEN NOT isnan(amount) THEN 'amount_band='
                || len([edge FOR edge IN [900, 1000, 2000, 3000, 5000, 10000] IF amount >= edge]) END AS a,
           'country=' || country AS b, 'currency=' || currency AS c,
           'merchant_category=' || merchant_category AS d, 'transaction_type=' || transaction_type AS e
    FROM bank_transactions WHERE label_is_fraud IS NOT NULL
),
patterns AS (
    SELECT concat_ws('&', a, b, c, d, e) AS pattern, list_count([a, b, c, d, e])::INT AS traits,
           5 - bit_count(grouping(a, b, c, d, e)) AS fixed, count(*) AS hits,
           count(*) FILTER (fraud) AS caught, (SELECT count(*) FROM labelled WHERE fraud) AS frauds
    FROM labelled GROUP BY CUBE (a, b, c, d, e)
)
SELECT pattern, traits, hits, caught, caught / hits AS precision, caught / frauds AS recall
FROM patterns
WHERE traits = fixed AND traits BETWEEN 1 AND 3
  AND caught >= 3 AND 100 * caught >= frauds AND 2 * caught >= hits
