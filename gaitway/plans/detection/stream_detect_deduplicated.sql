WITH once AS (SELECT DISTINCT session_id, device_id, sensor_type, time_ns, x, y, z FROM readings),
spread AS ${in_windows:once},
means AS (
    SELECT event_timestamp, session_id, device_id, avg(magnitude) AS avg_magnitude, count(*) AS reading_count
    FROM spread
    WHERE window_end + 10 <= (SELECT max(seconds) FROM spread)
    GROUP BY ALL
)
SELECT event_timestamp, session_id, device_id, activity, confidence, avg_magnitude, reading_count FROM ${labelled:means}
