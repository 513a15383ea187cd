WITH spread AS (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS delivery FROM ${in_windows:readings}),
clocks AS (SELECT device_id, delivery, max(seconds) AS newest FROM spread GROUP BY ALL),
means AS (
    SELECT event_timestamp, session_id, device_id, avg(magnitude) AS avg_magnitude
    FROM spread AS s
    WHERE delivery <= (
        SELECT min(c.delivery) FROM clocks AS c
        WHERE c.device_id IS NOT DISTINCT FROM s.device_id AND s.window_end + 10 <= c.newest)
    GROUP BY ALL
)
SELECT event_timestamp, session_id, device_id, activity, confidence, avg_magnitude FROM ${labelled:means}
