WITH centred AS (
    SELECT seq, user_id, amount, round(amount * 100) AS cents,
           median(round(amount * 100)) OVER (PARTITION BY user_id) AS centre
    FROM bank_transactions WHERE user_id IS NOT NULL AND isfinite(amount)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10
)
SELECT seq, user_id, amount, centre / 100 AS median_amount, spread / 100 AS median_deviation,
       (cents - centre) / spread AS deviations
FROM (SELECT *, median(abs(cents - centre)) OVER (PARTITION BY user_id) AS spread FROM centred)
WHERE spread > 0 AND cents - centre > 10 * spread
