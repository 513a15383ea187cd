SELECT event_timestamp - INTERVAL 10 SECOND AS window_start, event_timestamp AS window_end,
       session_id, device_id, avg_magnitude
FROM ${detected:readings}
