SELECT * EXCLUDE (update_seq),
       CASE WHEN update_seq IS NULL THEN 'kept'
            WHEN user_id IN (SELECT user_id FROM stored_profiles) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM ${profile_versions}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_seq DESC NULLS LAST) = 1
