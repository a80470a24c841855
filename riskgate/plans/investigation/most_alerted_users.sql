WITH users AS (
    SELECT user_id, count(*) AS alerts, coalesce(sum(amount), 0) AS total_amount,
           first(fraud_type ORDER BY of_type DESC, fraud_type) AS main_type
    FROM (SELECT *, count(fraud_type) OVER (PARTITION BY user_id, fraud_type) AS of_type FROM ${stored_alerts})
    WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT coalesce(usual_country, 'UNKNOWN') AS home_country,
       row_number() OVER (PARTITION BY home_country ORDER BY alerts DESC, user_id)::INT AS user_rank, users.*
FROM users LEFT JOIN stored_profiles USING (user_id)
QUALIFY user_rank <= 10
