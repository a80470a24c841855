-- The fewest shared devices between every two connected users.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.user_id AS near, b.user_id AS far
    FROM ${user_devices} a JOIN ${user_devices} b USING (device)
),
waves AS (
    SELECT user_id, 0 AS hops, [user_id] AS front, [user_id] AS seen
    FROM (SELECT DISTINCT user_id FROM bank_transactions WHERE user_id IS NOT NULL)
    UNION ALL
    SELECT user_id, hops + 1, list(DISTINCT far), seen || list(DISTINCT far)
    FROM (SELECT *, unnest(front) AS near FROM waves) JOIN links USING (near)
    WHERE NOT list_contains(seen, far)
    GROUP BY user_id, hops, seen
)
SELECT *, other IN (SELECT user_id FROM bank_transactions WHERE label_is_fraud) AS other_is_fraud
FROM (SELECT user_id, hops, unnest(front) AS other FROM waves)
