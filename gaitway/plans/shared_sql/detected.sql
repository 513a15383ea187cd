-- Every non-empty window of some readings, labelled.
WITH means AS (
    SELECT event_timestamp, session_id, device_id, avg(magnitude) AS avg_magnitude
    FROM ${in_windows:$input}
    GROUP BY ALL
)
SELECT event_timestamp, session_id, device_id, activity, confidence, avg_magnitude FROM ${labelled:means}
