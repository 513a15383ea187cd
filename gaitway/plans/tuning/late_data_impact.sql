WITH clocked AS (
    SELECT *, max(time_ns::DOUBLE / 1e9) OVER (
                  ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM readings
    WHERE sensor_type = 'accelerometer'
), whole AS (
    SELECT event_timestamp, session_id, device_id, count(*) AS reading_count, avg(magnitude) AS avg_magnitude,
           count(*) FILTER (clock >= window_end + 10) AS missed_count,
           avg(magnitude) FILTER (clock IS NULL OR clock < window_end + 10) AS live_mean
    FROM ${in_windows:clocked}
    GROUP BY ALL
), live AS (
    SELECT event_timestamp, session_id, device_id, reading_count, missed_count,
           activity AS full_activity, live_mean AS avg_magnitude
    FROM ${labelled:whole}
)
SELECT event_timestamp, session_id, device_id, reading_count, missed_count, full_activity,
       CASE WHEN missed_count < reading_count THEN activity END AS live_activity
FROM ${labelled:live}
WHERE missed_count > 0
