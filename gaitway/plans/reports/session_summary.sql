SELECT session_id, device_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(*) AS window_count,
       2 * count(*) FILTER (activity = 'stationary') AS stationary_seconds,
       2 * count(*) FILTER (activity = 'walking') AS walking_seconds,
       2 * count(*) FILTER (activity = 'running') AS running_seconds,
       2 * count(*) FILTER (activity = 'sprinting') AS sprinting_seconds,
       avg(avg_magnitude) FILTER (isfinite(avg_magnitude)) AS mean_magnitude,
       max(avg_magnitude) FILTER (isfinite(avg_magnitude)) AS max_magnitude,
       first(activity ORDER BY frequency DESC, event_timestamp) AS main_activity
FROM (SELECT *, count(*) OVER (PARTITION BY session_id, device_id, activity) AS frequency FROM ${stored_windows})
GROUP BY ALL
