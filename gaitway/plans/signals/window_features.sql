WITH spread AS (
    SELECT *, (floor(time_ns::DOUBLE / 1e9 / 2)::BIGINT + unnest([1, 2, 3, 4, 5])) * 2 AS window_end FROM ${signal}
)
SELECT make_timestamp(window_end * 1000000) AS event_timestamp, session_id, device_id, count(*) AS sample_count,
       avg(magnitude) AS mean_magnitude, stddev_samp(magnitude) AS std_magnitude,
       quantile_disc(magnitude, 0.5) AS median_magnitude, max(magnitude) AS max_magnitude,
       sqrt(avg(magnitude * magnitude)) AS rms_magnitude, avg(jerk) AS mean_jerk
FROM (
    SELECT *, abs(magnitude - lag(magnitude) OVER w) / ((time_ns - lag(time_ns) OVER w) / 1e9) AS jerk
    FROM spread
    WINDOW w AS (PARTITION BY window_end, session_id, device_id ORDER BY time_ns))
GROUP BY ALL
