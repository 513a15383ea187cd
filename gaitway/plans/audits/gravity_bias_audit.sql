SELECT *, reading_count >= 20 AND abs(bias - 9.81) <= 1.5 AS has_gravity
FROM (
    SELECT session_id, device_id, count(*) AS reading_count, sqrt(avg(x) ^ 2 + avg(y) ^ 2 + avg(z) ^ 2) AS bias,
           avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude
    FROM readings
    WHERE sensor_type = 'accelerometer' AND isfinite(x) AND isfinite(y) AND isfinite(z)
    GROUP BY ALL)
