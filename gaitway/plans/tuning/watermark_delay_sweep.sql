WITH clocked AS (
    SELECT max(time_ns) OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - time_ns::HUGEINT AS behind_fleet,
           max(time_ns) OVER (PARTITION BY device_id ORDER BY epoch_us(received_at)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - time_ns::HUGEINT AS behind_device
    FROM readings
    WHERE sensor_type = 'accelerometer' AND time_ns IS NOT NULL
)
SELECT *, late_count / (SELECT nullif(count(*), 0) FROM clocked) AS late_share
FROM (
    SELECT scope, delay_seconds,
           (SELECT count(*) FROM clocked
            WHERE if(scope = 'fleet', behind_fleet, behind_device) > delay_seconds::BIGINT * 1000000000) AS late_count
    FROM unnest(['fleet', 'device']) AS scopes (scope), unnest([0, 2, 10, 30, 60, 600, 3600]) AS delays (delay_seconds))
