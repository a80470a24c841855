SELECT user_id, min(other) AS ring_id, count(*) AS ring_size, count(*) FILTER (other_is_fraud) AS fraud_users
FROM ${user_distances}
GROUP BY user_id
HAVING count(*) > 1
