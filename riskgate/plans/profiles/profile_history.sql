WITH winners AS (
    SELECT *, (avg_amount, std_amount, usual_country, usual_device, usual_categories,
               total_transactions, account_age_days, refund_count_30d) AS content
    FROM ${profile_versions} WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, created_at ORDER BY update_seq DESC NULLS LAST) = 1
),
changes AS (
    FROM winners
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY user_id ORDER BY created_at)
)
SELECT user_id, (row_number() OVER own)::INT AS version_no, created_at AS valid_from,
       lead(created_at) OVER own AS valid_to, * EXCLUDE (user_id, update_seq, created_at, content)
FROM changes
WINDOW own AS (PARTITION BY user_id ORDER BY created_at)
