WITH spread AS (
    SELECT size_seconds, slide_seconds, session_id, device_id, sqrt(x * x + y * y + z * z) AS magnitude,
           floor(floor(time_ns::DOUBLE / 1e9) / slide_seconds)::BIGINT + unnest(range(size_seconds // slide_seconds))
               AS slot
    FROM readings, (VALUES (4, 2), (10, 2), (10, 10), (30, 10)) AS settings (size_seconds, slide_seconds)
    WHERE sensor_type = 'accelerometer' AND time_ns IS NOT NULL
), means AS (
    SELECT size_seconds, slide_seconds, session_id, device_id, slot, avg(magnitude) AS avg_magnitude
    FROM spread GROUP BY ALL
)
SELECT size_seconds, slide_seconds, activity, count(*) AS window_count, count(*) FILTER (switches) AS switch_count
FROM (
    SELECT *, lag(slot) OVER s = slot - 1 AND lag(activity) OVER s <> activity AS switches
    FROM ${labelled:means}
    WINDOW s AS (PARTITION BY size_seconds, slide_seconds, session_id, device_id ORDER BY slot))
GROUP BY ALL
