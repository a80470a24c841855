SELECT sum(seen)::BIGINT AS total_transactions, sum(flagged)::BIGINT AS total_frauds,
       if(sum(seen) > 0, 100 * sum(flagged) / sum(seen), 0) AS fraud_rate_pct, max(received_at) AS last_update
FROM (
    SELECT 1 AS seen, alerted::INT AS flagged, received_at FROM ${judged_transactions}
    UNION ALL
    SELECT total_transactions, total_frauds, NULL FROM ${stored_totals}
)
