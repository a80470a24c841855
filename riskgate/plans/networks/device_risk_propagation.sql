WITH RECURSIVE links AS ${user_devices},
passes AS (
    SELECT 0 AS pass, user_id, avg((label_is_fraud IS TRUE)::INT) AS own_risk, own_risk AS spread_risk
    FROM bank_transactions WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT pass + 1, user_id, own_risk, (own_risk + avg(if(device IS NULL, own_risk, device_risk))) / 2
    FROM (
        SELECT *, avg(spread_risk) OVER (PARTITION BY device) AS device_risk
        FROM passes LEFT JOIN links USING (user_id) WHERE pass < 10
    )
    GROUP BY pass, user_id, own_risk
)
SELECT user_id, own_risk, spread_risk FROM passes WHERE pass = 10
