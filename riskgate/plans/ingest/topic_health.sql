SELECT decoded.broker_time::DATE AS arrival_day, count(*) AS messages,
       count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status = 'empty') AS empty,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'bad_field') AS bad_field, count(*) FILTER (status = 'no_id') AS no_id,
       count(*) FILTER (msg_key IS NULL) AS keyless,
       count(*) FILTER (msg_key <> encode(user_id)) AS misrouted,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes
FROM ${decoded_messages} decoded JOIN topic_messages USING (msg_offset)
GROUP BY arrival_day
