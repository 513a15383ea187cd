WITH gyro AS (
    SELECT session_id, device_id, time_ns, {'gyro_time_ns': time_ns, 'gyro_x': x, 'gyro_y': y, 'gyro_z': z} AS reading
    FROM readings
    WHERE sensor_type = 'gyroscope' AND time_ns IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)
    QUALIFY row_number() OVER (PARTITION BY session_id, device_id, time_ns ORDER BY x DESC, y DESC, z DESC) = 1
)
SELECT session_id, device_id, time_ns, x, y, z, partner.*
FROM (
    SELECT a.*, CASE WHEN a.time_ns::HUGEINT - g.time_ns <= 1000000000 THEN g.reading END AS partner
    FROM (SELECT * FROM readings WHERE sensor_type = 'accelerometer' AND time_ns IS NOT NULL) AS a
    ASOF LEFT JOIN gyro AS g ON a.session_id = g.session_id AND a.device_id = g.device_id AND a.time_ns >= g.time_ns)
