WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER own + INTERVAL 30 MINUTES AS opens
    FROM ${judged_transactions} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS transactions,
       count(*) FILTER (alerted) AS alerts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS number FROM gaps)
GROUP BY user_id, number
