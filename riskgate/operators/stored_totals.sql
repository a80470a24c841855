-- The stored counters as one row, with defaults.
WITH fields AS (
    SELECT *, if(trim(field_text) SIMILAR TO '[+-]?\d+', try_cast(field_text AS BIGINT), NULL) AS number
    FROM stored_counters
)
SELECT coalesce(max(number) FILTER (field_name = 'total_transactions'), 0) AS total_transactions,
       coalesce(max(number) FILTER (field_name = 'total_frauds'), 0) AS total_frauds,
       coalesce(max(field_text) FILTER (field_name = 'last_update'), '—') AS last_update,
       coalesce(max(field_text) FILTER (field_name = 'pipeline_start'), '—') AS started_at
FROM fields
