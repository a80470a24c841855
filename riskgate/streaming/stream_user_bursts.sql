SELECT user_id, time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(back) AS window_start,
       count(*) AS transactions, coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM (SELECT *, unnest([0, 5]) AS back FROM ${utc_transactions})
WHERE user_id IS NOT NULL
  AND event_time BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY user_id, window_start
HAVING count(*) >= 3
