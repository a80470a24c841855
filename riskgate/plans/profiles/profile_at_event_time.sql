SELECT seq, created_at AS profile_time,
       CASE WHEN isfinite(amount) AND isfinite(avg_amount) AND isfinite(std_amount) AND std_amount > 0
            THEN (amount - avg_amount) / std_amount END AS amount_z,
       country <> usual_country AS unusual_country, device_fingerprint <> usual_device AS unusual_device
FROM ${utc_transactions} event
LEFT JOIN ${profile_versions} profile ON profile.user_id = event.user_id AND created_at <= event_time
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY created_at DESC, update_seq DESC NULLS LAST) = 1
