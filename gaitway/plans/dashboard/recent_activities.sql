SELECT row_number() OVER (ORDER BY event_timestamp DESC, device_id NULLS FIRST, session_id NULLS FIRST)::INT AS recency,
       event_timestamp, session_id, device_id, activity, confidence, avg_magnitude
FROM ${stored_windows}
QUALIFY recency <= 100
