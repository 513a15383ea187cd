WITH moments AS (
    SELECT device_id, event_timestamp, max(avg_magnitude) AS intensity,
           event_timestamp > lag(event_timestamp) OVER (PARTITION BY device_id ORDER BY event_timestamp)
                             + INTERVAL 30 SECOND AS starts
    FROM ${stored_windows}
    WHERE isfinite(avg_magnitude) AND activity IN ('walking', 'running', 'sprinting')
    GROUP BY device_id, event_timestamp
)
SELECT device_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, 2 * count(*) AS active_seconds,
       avg(intensity) AS mean_intensity, max(intensity) AS peak_intensity
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS episode FROM moments)
GROUP BY device_id, episode
HAVING count(*) >= 30
