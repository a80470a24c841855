SELECT received_at::DATE AS arrival_day, measure, count(*) AS observations,
       list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50,
       list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99, max(delay) AS worst
FROM (
    SELECT received_at, unnest(['latency', 'arrival_lag']) AS measure,
           unnest([latency_ms, (epoch_us(received_at) - epoch_us(event_time)) / 1000]) AS delay
    FROM ${utc_transactions}
)
WHERE isfinite(delay)
GROUP BY arrival_day, measure
