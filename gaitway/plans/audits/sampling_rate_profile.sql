WITH intervals AS (
    SELECT *, ((time_ns::HUGEINT - lag(time_ns) OVER (PARTITION BY session_id, device_id, sensor_type ORDER BY time_ns))
               // 1000)::BIGINT AS micros
    FROM (SELECT DISTINCT session_id, device_id, sensor_type, time_ns FROM readings WHERE time_ns IS NOT NULL)
)
SELECT session_id, device_id, sensor_type, count(*) AS sample_count, min(middle) AS median_interval_us,
       max(micros) AS max_interval_us, count(*) FILTER (micros > 3 * middle) AS dropout_count
FROM (SELECT *, quantile_disc(micros, 0.5) OVER (PARTITION BY session_id, device_id, sensor_type) AS middle
      FROM intervals)
GROUP BY ALL
