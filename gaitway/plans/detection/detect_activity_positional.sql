WITH flattened AS ${positional_readings}
SELECT * FROM ${detected:flattened}
