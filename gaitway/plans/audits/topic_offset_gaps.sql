SELECT partition_id, lag(log_offset) OVER p + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - lag(log_offset) OVER p - 1 AS missing_count,
       make_timestamp(epoch_us(lag(log_time) OVER p)) AS time_before, make_timestamp(epoch_us(log_time)) AS time_after
FROM sensor_topic
WINDOW p AS (PARTITION BY partition_id ORDER BY log_offset)
QUALIFY missing_count > 0
