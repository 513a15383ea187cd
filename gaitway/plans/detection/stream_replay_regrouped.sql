WITH spread AS (
    SELECT device_id, time_ns::DOUBLE / 1e9 AS seconds, sqrt(x * x + y * y + z * z) AS magnitude,
           (floor(time_ns::DOUBLE / 1e9 / 10)::BIGINT + unnest([1, 2, 3])) * 10 AS window_end
    FROM ${log_readings}
    WHERE sensor_type = 'accelerometer' AND time_ns IS NOT NULL
), means AS (
    SELECT make_timestamp(window_end * 1000000) AS event_timestamp, device_id, avg(magnitude) AS avg_magnitude
    FROM spread
    WHERE window_end + 10 <= (SELECT max(seconds) FROM spread)
    GROUP BY ALL
)
SELECT event_timestamp, device_id, activity, confidence, avg_magnitude FROM ${labelled:means}
