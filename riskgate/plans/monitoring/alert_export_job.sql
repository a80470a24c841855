SELECT * EXCLUDE (push_seq, age, passes_filter) FROM ${stored_alerts} WHERE passes_filter
