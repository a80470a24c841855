SELECT * EXCLUDE (broker_time) FROM ${decoded_messages}
