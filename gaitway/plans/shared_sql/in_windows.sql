-- Each timed accelerometer reading once for each of its five windows.
SELECT *, make_timestamp(window_end * 1000000) AS event_timestamp
FROM (
    SELECT *, (floor(seconds / 2)::BIGINT + unnest([1, 2, 3, 4, 5])) * 2 AS window_end
    FROM (
        SELECT *, time_ns::DOUBLE / 1e9 AS seconds, sqrt(x * x + y * y + z * z) AS magnitude
        FROM $input
        WHERE sensor_type = 'accelerometer' AND time_ns IS NOT NULL))
