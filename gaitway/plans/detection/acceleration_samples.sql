SELECT message_id, session_id, device_id, make_timestamp(floor(time_ns::DOUBLE / 1e9 * 1e6)::BIGINT) AS event_time,
       x, y, z, sqrt(x * x + y * y + z * z) AS magnitude
FROM readings
WHERE sensor_type = 'accelerometer' AND time_ns IS NOT NULL
