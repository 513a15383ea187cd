-- One finite acceleration magnitude per session and instant.
SELECT session_id, device_id, time_ns, max(sqrt(x * x + y * y + z * z)) AS magnitude
FROM readings
WHERE sensor_type = 'accelerometer' AND time_ns IS NOT NULL AND isfinite(sqrt(x * x + y * y + z * z))
GROUP BY ALL
