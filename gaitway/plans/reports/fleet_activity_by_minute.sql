WITH states AS (
    SELECT minute_start, device_id, first(activity ORDER BY n DESC, activity) AS state
    FROM (
        SELECT date_trunc('minute', event_timestamp) AS minute_start, device_id, activity, count(*) AS n
        FROM ${stored_windows}
        GROUP BY ALL)
    GROUP BY ALL
)
SELECT minute_start, count(*) AS device_count,
       count(*) FILTER (state = 'stationary') AS stationary_devices,
       count(*) FILTER (state = 'walking') AS walking_devices,
       count(*) FILTER (state = 'running') AS running_devices,
       count(*) FILTER (state = 'sprinting') AS sprinting_devices
FROM states
GROUP BY ALL
