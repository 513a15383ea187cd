-- Each session's unbroken runs of one label.
SELECT session_id, device_id, min(event_timestamp) AS run_start, max(event_timestamp) AS run_end, activity,
       count(*) AS window_count
FROM (
    SELECT *, sum(starts) OVER (PARTITION BY session_id, device_id ORDER BY event_timestamp) AS run
    FROM (
        SELECT *, CASE WHEN activity = lag(activity) OVER s
                        AND event_timestamp <= lag(event_timestamp) OVER s + INTERVAL 2 SECOND THEN 0 ELSE 1
                            END AS starts
        FROM ${stored_windows}
        WINDOW s AS (PARTITION BY session_id, device_id ORDER BY event_timestamp)))
GROUP BY session_id, device_id, run, activity
