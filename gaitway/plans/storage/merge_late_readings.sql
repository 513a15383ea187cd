WITH means AS (
    SELECT event_timestamp, session_id, device_id, avg(magnitude) AS avg_magnitude, count(*) AS reading_count,
           make_timestamp(epoch_us(min(received_at)))::DATE AS first_load,
           make_timestamp(epoch_us(max(received_at)))::DATE AS last_load
    FROM ${in_windows:readings}
    GROUP BY ALL
)
SELECT event_timestamp, session_id, device_id, activity, confidence, avg_magnitude, reading_count, first_load, last_load
FROM ${labelled:means}
