WITH originals AS (
    FROM ${stored_alerts} QUALIFY alert_id IS NULL OR push_seq = min(push_seq) OVER (PARTITION BY alert_id)
),
gaps AS (
    SELECT *, event_time > lag(event_time) OVER own + INTERVAL 30 MINUTES AS opens
    FROM originals WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, min(event_time) AS opened_at, max(event_time) AS last_alert_at, count(*) AS alerts,
       coalesce(string_agg(DISTINCT fraud_type, ',' ORDER BY fraud_type), '') AS alert_types,
       max(fraud_score) AS top_score, coalesce(sum(amount), 0) AS total_amount
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS case_no FROM gaps)
GROUP BY user_id, case_no
