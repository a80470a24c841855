WITH records AS (
    SELECT 'stream' AS path, msg_offset AS number, broker_time AS arrived, is_fraud FROM ${screened_messages}
    UNION ALL
    SELECT 'direct', seq, received_at, is_fraud FROM ${direct_screening_job} JOIN ${utc_transactions} USING (seq)
),
aged AS (
    SELECT *, row_number() OVER (ORDER BY arrived DESC, path DESC, number DESC) AS age,
           row_number() OVER (PARTITION BY is_fraud ORDER BY arrived DESC, path DESC, number DESC) AS alert_age
    FROM records
)
SELECT source_path, count(path) AS total_transactions, count(*) FILTER (is_fraud) AS total_frauds,
       count(*) FILTER (age <= 200) AS in_live_feed,
       count(*) FILTER (is_fraud AND alert_age <= 500) AS in_alert_feed, max(arrived) AS last_arrival
FROM (VALUES ('stream'), ('direct'), ('all')) paths(source_path)
LEFT JOIN aged ON source_path IN (path, 'all')
GROUP BY source_path
