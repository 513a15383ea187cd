WITH once AS (
    SELECT DISTINCT session_id, device_id, sensor_type, time_ns, x, y, z, sqrt(x * x + y * y + z * z) AS magnitude
    FROM readings
    WHERE isfinite(sqrt(x * x + y * y + z * z))
)
SELECT session_id, device_id, a.time_ns AS accel_time_ns, g.time_ns AS gyro_time_ns,
       a.magnitude AS acceleration, g.magnitude AS rotation
FROM once AS a JOIN once AS g USING (session_id, device_id)
WHERE a.sensor_type = 'accelerometer' AND g.sensor_type = 'gyroscope'
  AND abs(a.time_ns::HUGEINT - g.time_ns) <= 50000000
