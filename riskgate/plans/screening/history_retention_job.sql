WITH days AS (
    SELECT *, max(arrival_day) OVER () - arrival_day >= 30 AS expired FROM ${stream_restart_job}
)
SELECT arrival_day, expired, if(expired, alerts, scored) AS scored_kept,
       scored - scored_kept AS scored_removed, if(expired, 0, rejected) AS rejected_kept,
       rejected - rejected_kept AS rejected_removed, alerts
FROM days
