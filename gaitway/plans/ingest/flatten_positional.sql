SELECT * FROM ${positional_readings}
