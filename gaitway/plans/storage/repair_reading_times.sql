WITH lagged AS (
    SELECT *, (arrived - (arrived % 1000 + 1000) % 1000) // 1000
              - (scaled - (scaled % 1000000 + 1000000) % 1000000) // 1000000 AS lag_ms
    FROM (
        SELECT *, epoch_us(received_at) AS arrived,
               time_ns::HUGEINT * if(time_ns BETWEEN 1000000000000 AND 9000000000000, 1000000, 1) AS scaled
        FROM readings)
), judged AS (
    SELECT *, min(lag_ms) OVER s AS least_lag,
           CASE WHEN min(lag_ms) OVER s < -10000 THEN 'ahead'
                WHEN min(lag_ms) OVER s > 10000
                THEN if(quantile_disc(lag_ms, 0.5) OVER s - min(lag_ms) OVER s <= 10000, 'behind', 'backlog')
                ELSE 'ok' END AS clock
    FROM lagged
    WINDOW s AS (PARTITION BY session_id, device_id)
)
SELECT message_id, session_id, device_id, sensor_type, x, y, z, accuracy,
       try_cast(scaled + shift * 1000000 AS BIGINT) AS time_ns, make_timestamp(arrived) AS received_at,
       shifted.time_ns AS original_ns, clock, shift::BIGINT AS shift_ms
FROM (SELECT *, if(clock IN ('ahead', 'behind'), least_lag, 0) AS shift FROM judged) AS shifted
