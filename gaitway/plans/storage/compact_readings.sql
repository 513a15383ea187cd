SELECT message_id, session_id, device_id, sensor_type, x, y, z, accuracy, time_ns,
       make_timestamp(epoch_us(min(received_at))) AS received_at, count(*) AS copy_count
FROM readings
GROUP BY ALL
