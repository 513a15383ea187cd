WITH arrivals AS (
    SELECT device_id, micros, count(*) AS n, count(*) FILTER (sensor_type = 'accelerometer') AS accelerometer,
           micros - lag(micros) OVER (PARTITION BY device_id ORDER BY micros) > 30000000 AS starts
    FROM (SELECT *, epoch_us(received_at) AS micros FROM readings)
    GROUP BY device_id, micros
)
SELECT device_id, make_timestamp(min(micros)) AS first_seen, make_timestamp(max(micros)) AS last_seen,
       sum(n)::BIGINT AS reading_count, sum(accelerometer)::BIGINT AS accelerometer_count
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY micros) AS contact FROM arrivals)
GROUP BY device_id, contact
HAVING max(micros) + 40000000 <= (SELECT max(micros) FROM arrivals)
