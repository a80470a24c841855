SELECT seq, user_id, lag(seq) OVER own AS previous_seq,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(latitude - lag(latitude) OVER own) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(lag(latitude) OVER own))
             * sin(radians(longitude - lag(longitude) OVER own) / 2) ^ 2))) AS distance_km,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER own)) / 1e6 AS elapsed_seconds
FROM bank_transactions
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
  AND NOT (latitude = 0 AND longitude = 0)
WINDOW own AS (PARTITION BY user_id ORDER BY event_time, seq)
QUALIFY previous_seq IS NOT NULL AND distance_km > 100 AND distance_km > 900 * elapsed_seconds / 3600
