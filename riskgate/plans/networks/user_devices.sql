-- The distinct pairs of a user and a usable device.
SELECT DISTINCT user_id, device_fingerprint AS device
FROM bank_transactions
WHERE user_id IS NOT NULL AND lower(device_fingerprint) NOT IN ('', 'unknown_device')
