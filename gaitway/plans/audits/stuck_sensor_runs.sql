WITH samples AS (
    SELECT session_id, device_id, sensor_type, time_ns, x, y, z
    FROM readings
    WHERE time_ns IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)
    QUALIFY row_number() OVER (PARTITION BY session_id, device_id, sensor_type, time_ns ORDER BY x DESC, y DESC,
    z DESC) = 1
), flagged AS (
    SELECT *, CASE WHEN x = lag(x) OVER s AND y = lag(y) OVER s AND z = lag(z) OVER s THEN 0 ELSE 1 END AS starts
    FROM samples
    WINDOW s AS (PARTITION BY session_id, device_id, sensor_type ORDER BY time_ns)
)
SELECT session_id, device_id, sensor_type, min(time_ns) AS first_ns, max(time_ns) AS last_ns, count(*) AS sample_count,
       min(x) AS x, min(y) AS y, min(z) AS z
FROM (SELECT *, sum(starts) OVER (PARTITION BY session_id, device_id, sensor_type ORDER BY time_ns) AS run FROM flagged)
GROUP BY session_id, device_id, sensor_type, run
HAVING count(*) >= 10
