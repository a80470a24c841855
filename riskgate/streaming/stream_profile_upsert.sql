SELECT user_id, * EXCLUDE (user_id)
FROM ${profile_versions}
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY created_at DESC NULLS LAST, update_seq DESC NULLS LAST) = 1
