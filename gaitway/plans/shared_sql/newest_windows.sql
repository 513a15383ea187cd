-- Each device's newest window.
SELECT device_id, event_timestamp, session_id, activity, confidence, avg_magnitude
FROM $input
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY event_timestamp DESC, session_id DESC NULLS LAST, log_offset DESC) = 1
