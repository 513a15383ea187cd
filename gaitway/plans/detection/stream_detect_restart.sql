WITH decoded AS ${log_readings},
spread AS ${in_windows:decoded},
clocks AS (SELECT log_date, max(seconds) AS newest FROM spread GROUP BY ALL),
closings AS (
    SELECT window_end, min(log_date) AS emitted_after
    FROM (SELECT DISTINCT window_end FROM spread) JOIN clocks ON window_end + 10 <= newest
    GROUP BY ALL
), means AS (
    SELECT event_timestamp, session_id, device_id, emitted_after, avg(magnitude) AS avg_magnitude
    FROM spread JOIN closings USING (window_end)
    WHERE log_date <= emitted_after
    GROUP BY ALL
)
SELECT event_timestamp, session_id, device_id, activity, confidence, avg_magnitude, emitted_after FROM ${labelled:means}
