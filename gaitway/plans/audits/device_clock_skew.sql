SELECT device_id, count(*) AS reading_count, min(lag_ms) AS min_lag_ms, quantile_disc(lag_ms, 0.5) AS median_lag_ms,
       max(lag_ms) AS max_lag_ms,
       CASE WHEN min(lag_ms) < -10000 THEN 'ahead' WHEN min(lag_ms) > 10000 THEN 'behind' ELSE 'ok' END AS verdict
FROM (
    SELECT device_id, floor(epoch_us(received_at) / 1000)::BIGINT - time_ns // 1000000 + (time_ns % 1000000 < 0)::INT
           AS lag_ms
    FROM readings
    WHERE time_ns IS NOT NULL)
GROUP BY ALL
