SELECT * EXCLUDE (log_date), DATE '1970-01-01' + floor(floor(time_ns::DOUBLE / 1e9) / 86400)::INT AS event_date
FROM ${log_readings}
