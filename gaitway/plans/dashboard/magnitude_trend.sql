SELECT device_id, date_trunc('minute', event_timestamp) AS bucket_start, count(*) AS window_count,
       avg(avg_magnitude) AS mean_magnitude, min(avg_magnitude) AS min_magnitude, max(avg_magnitude) AS max_magnitude
FROM ${stored_windows}
WHERE isfinite(avg_magnitude)
GROUP BY ALL
