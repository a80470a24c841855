SELECT user_id, min(hops) AS hops, first(other ORDER BY hops, other) AS nearest_fraud_user
FROM ${user_distances}
WHERE other_is_fraud
GROUP BY user_id
