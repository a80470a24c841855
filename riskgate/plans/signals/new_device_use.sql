SELECT seq, user_id, device_fingerprint, event_time,
       count(DISTINCT device_fingerprint) OVER (PARTITION BY user_id ORDER BY event_time, seq) - 1
           AS known_devices,
       country IS NOT NULL
           AND row_number() OVER (PARTITION BY user_id, country ORDER BY event_time, seq) = 1 AS new_country
FROM ${utc_transactions}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  AND lower(device_fingerprint) NOT IN ('', 'unknown_device')
QUALIFY known_devices > 0
    AND row_number() OVER (PARTITION BY user_id, device_fingerprint ORDER BY event_time, seq) = 1
