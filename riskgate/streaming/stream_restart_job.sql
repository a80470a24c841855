SELECT timezone('UTC', topic.broker_time)::DATE AS arrival_day, count(*) - count(is_fraud) AS rejected,
       count(is_fraud) AS scored, count(*) FILTER (is_fraud) AS alerts, count(*) AS distinct_offsets
FROM topic_messages topic LEFT JOIN ${screened_messages} USING (msg_offset)
GROUP BY arrival_day
