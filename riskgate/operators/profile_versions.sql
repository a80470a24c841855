-- The stored profiles and the distinct updates that name a user.
SELECT DISTINCT * REPLACE (timezone('UTC', created_at) AS created_at)
FROM (FROM profile_updates UNION ALL BY NAME FROM stored_profiles)
WHERE user_id IS NOT NULL
