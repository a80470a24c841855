WITH runs AS (
    SELECT (row_number() OVER in_order - 1)::INT AS run_no, started_at,
           lead(started_at) OVER in_order AS ended_at
    FROM (SELECT timezone('UTC', reset_at) AS started_at FROM counter_resets UNION SELECT NULL)
    WINDOW in_order AS (ORDER BY started_at NULLS FIRST)
)
SELECT run_no, started_at, count(seq) AS total_transactions, count(*) FILTER (alerted) AS total_frauds,
       if(total_transactions > 0, 100 * total_frauds / total_transactions, 0) AS fraud_rate_pct,
       max(received_at) AS last_update, ended_at IS NULL AS is_current
FROM runs
LEFT JOIN ${judged_transactions}
    ON received_at >= coalesce(started_at, '-infinity') AND received_at < coalesce(ended_at, 'infinity')
GROUP BY run_no, started_at, ended_at
