WITH labels AS (
    SELECT msg_offset, try(json_extract(decode(msg_value), 'is_fraud')::VARCHAR) AS label FROM topic_messages
)
SELECT broker_time::DATE AS arrival_day, count(*) AS labelled, count(*) FILTER (label = 'true') AS frauds,
       count(*) FILTER (is_fraud) AS alerts, count(*) FILTER (is_fraud AND label = 'true') AS caught,
       count(*) FILTER (is_fraud AND label = 'true' AND first_rule IS NULL) AS caught_by_model_alone,
       caught / nullif(alerts, 0) AS precision, caught / nullif(frauds, 0) AS recall
FROM ${screened_messages} JOIN labels USING (msg_offset)
WHERE label IN ('true', 'false')
GROUP BY arrival_day
