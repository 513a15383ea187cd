SELECT (3 - grouping(received_date) - grouping(sensor_type) - grouping(accuracy))::INT AS depth,
       received_date, sensor_type, accuracy, count(*) AS reading_count, count(DISTINCT device_id) AS device_count,
       count(*) - count(time_ns) AS untimed_count,
       count(*) - count(*) FILTER (isfinite(x) AND isfinite(y) AND isfinite(z)) AS bad_axis_count,
       count(*) FILTER (session_id IS NULL OR device_id IS NULL) AS anonymous_count
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date FROM readings)
GROUP BY ROLLUP (received_date, sensor_type, accuracy)
HAVING count(*) > 0
