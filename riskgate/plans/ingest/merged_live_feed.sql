SELECT * EXCLUDE (age) FROM ${stored_live_records}
