SELECT session_id, device_id, sensor_type,
       make_timestamp((time_ns // 1000000000 - (time_ns % 1000000000 < 0)::INT) * 1000000) AS second_start,
       count(*) AS reading_count, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
       avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
FROM (SELECT *, sqrt(x * x + y * y + z * z) AS magnitude FROM readings)
WHERE time_ns IS NOT NULL AND isfinite(magnitude)
GROUP BY ALL
