WITH samples AS (
    SELECT *, lead(time_ns) OVER s AS next_ns, lead(magnitude) OVER s AS next_magnitude
    FROM ${signal}
    WINDOW s AS (PARTITION BY session_id, device_id ORDER BY time_ns)
)
SELECT session_id, device_id, time_ns AS grid_ns, magnitude, false AS interpolated
FROM samples
WHERE time_ns % 100000000 = 0
UNION ALL
SELECT session_id, device_id, grid_ns::BIGINT,
       magnitude + (next_magnitude - magnitude) * ((grid_ns - time_ns) / (next_ns - time_ns)), true
FROM (
    SELECT *, (time_ns::HUGEINT // 100000000 + unnest(range(22))) * 100000000 AS grid_ns
    FROM samples
    WHERE next_ns::HUGEINT - time_ns <= 2000000000)
WHERE time_ns < grid_ns AND grid_ns < next_ns
