SELECT session_id, device_id,
       make_timestamp((time_ns // 60000000000 - (time_ns % 60000000000 < 0)::INT) * 60000000) AS minute_start,
       count(*) AS sample_count, count(*) FILTER (is_step) AS step_count
FROM (
    SELECT *, magnitude >= 2 AND magnitude > lag(magnitude) OVER s AND magnitude >= lead(magnitude) OVER s
              AND magnitude > coalesce(max(magnitude) OVER (s RANGE BETWEEN 250000000 PRECEDING AND 1 PRECEDING), 0)
              AND magnitude >= max(magnitude) OVER (s RANGE BETWEEN CURRENT ROW AND 250000000 FOLLOWING) AS is_step
    FROM ${signal}
    WINDOW s AS (PARTITION BY session_id, device_id ORDER BY time_ns::HUGEINT))
GROUP BY ALL
