SELECT *, CASE WHEN std_magnitude IS NULL OR isnan(std_magnitude) THEN 'unknown'
               WHEN std_magnitude < 0.5 THEN 'stationary' WHEN std_magnitude < 2.5 THEN 'walking'
               WHEN std_magnitude < 7 THEN 'running' ELSE 'sprinting' END AS activity
FROM (
    SELECT event_timestamp, session_id, device_id, count(magnitude) AS sample_count,
           CASE WHEN count(magnitude) < 2 THEN NULL
                WHEN bool_and(isfinite(magnitude)) THEN stddev_samp(magnitude) FILTER (isfinite(magnitude))
                ELSE 'NaN'::DOUBLE END AS std_magnitude
    FROM ${in_windows:readings}
    GROUP BY ALL)
