WITH profiles AS (
    SELECT *, CASE WHEN json_valid(usual_categories) THEN
                  CASE WHEN list_distinct(json_type(usual_categories, '$[*]')) = ['VARCHAR']
                       THEN usual_categories ->> '$[*]' END END AS categories
    FROM stored_profiles
)
SELECT seq, user_id,
       (amount - avg_amount > 3 * std_amount AND std_amount > 0 AND NOT isnan(amount - avg_amount))
           IS TRUE AS odd_amount,
       (country <> usual_country) IS TRUE AS odd_country,
       (device_fingerprint <> usual_device) IS TRUE AS odd_device,
       list_contains(categories, merchant_category) IS FALSE AS odd_category,
       odd_amount::INT + odd_country::INT + odd_device::INT + odd_category::INT AS odd_flags
FROM bank_transactions JOIN profiles USING (user_id)
WHERE odd_flags >= 2
