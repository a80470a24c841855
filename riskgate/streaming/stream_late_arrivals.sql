SELECT seq, transaction_id, event_time,
       max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
       (epoch_us(stream_time) - epoch_us(event_time)) / 1e6 AS seconds_behind
FROM ${utc_transactions}
QUALIFY seconds_behind > 600
