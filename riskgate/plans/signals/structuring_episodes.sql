WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER own + INTERVAL 24 HOURS AS opens
    FROM ${stream_deduplicate}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND amount >= 900 AND amount < 1000
    WINDOW own AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS transactions,
       sum(amount) AS total_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS episode FROM gaps)
GROUP BY user_id, episode
HAVING count(*) > 1
