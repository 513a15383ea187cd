SELECT * EXCLUDE (log_date) FROM ${log_readings}
