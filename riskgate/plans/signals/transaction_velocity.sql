SELECT seq, user_id, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       coalesce(sum(if(isfinite(amount), amount, NULL)) OVER last_day, 0) AS amount_24h,
       (count(DISTINCT country) OVER last_day)::INT AS countries_24h
FROM bank_transactions
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW last_hour AS (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 3599999999 PRECEDING),
       last_day AS (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 86399999999 PRECEDING)
