SELECT event_timestamp, session_id, device_id, ['stationary', 'walking', 'running', 'sprinting'][band] AS activity,
       [0.95, 0.85, 0.75, 0.70][band]::DOUBLE AS confidence, avg_magnitude, old_activity, profile_id
FROM (
    SELECT * RENAME (activity AS old_activity),
           CASE WHEN avg_magnitude < stationary_below THEN 1 WHEN avg_magnitude < walking_below THEN 2
                WHEN avg_magnitude < running_below THEN 3 ELSE 4 END AS band
    FROM ${stored_windows}, (SELECT * FROM band_profiles ORDER BY profile_id DESC LIMIT 1))
