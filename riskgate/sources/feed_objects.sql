-- The items of `feed` that are JSON objects, with their age among all items and their fields by type.
SELECT push_seq, age, body,
       map_from_entries([(name, body ->> name) FOR name IN json_keys(body)
                         IF json_type(body, name) = 'VARCHAR']) AS texts,
       map_from_entries([(name, nullif(try_cast(body ->> name AS DOUBLE), 'NaN')) FOR name IN json_keys(body)
                         IF json_type(body, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) AS numbers
FROM (
    SELECT push_seq, row_number() OVER (ORDER BY push_seq DESC) AS age,
           CASE WHEN json_valid(item) THEN if(json_type(item) = 'OBJECT', item::JSON, NULL) END AS body
    FROM feed
)
WHERE body IS NOT NULL
