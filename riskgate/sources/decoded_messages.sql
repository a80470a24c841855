-- Every topic message with its status and transaction fields.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text::JSON, NULL) END AS body
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
),
fields AS (
    SELECT *,
           [json_type(body, name) FOR name IN ['amount', 'latitude', 'longitude']] AS kinds,
           [CASE WHEN json_type(body, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN nullif((body ->> name)::DOUBLE, 'NaN') END
            FOR name IN ['amount', 'latitude', 'longitude']] AS numbers,
           body ->> 'timestamp' AS time_text,
           CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:\d\d)$')
                THEN timezone('UTC', try_cast(time_text AS TIMESTAMPTZ))
                WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d')
                THEN try_cast(time_text AS TIMESTAMP) END AS event_time
    FROM bodies
)
SELECT msg_offset, timezone('UTC', broker_time) AS broker_time,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN list_has_any(kinds, ['VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY'])
                 OR (time_text IS NOT NULL AND event_time IS NULL) THEN 'bad_field'
            WHEN (body ->> 'transaction_id') IS NULL THEN 'no_id'
            ELSE 'ok' END AS status,
       body ->> 'transaction_id' AS transaction_id, body ->> 'user_id' AS user_id,
       numbers[1] AS amount, body ->> 'currency' AS currency, event_time,
       numbers[2] AS latitude, numbers[3] AS longitude, body ->> 'ip_address' AS ip_address,
       body ->> 'device_fingerprint' AS device_fingerprint,
       body ->> 'merchant_category' AS merchant_category,
       body ->> 'transaction_type' AS transaction_type, body ->> 'country' AS country
FROM fields
