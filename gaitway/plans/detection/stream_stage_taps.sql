WITH filtered AS (SELECT * FROM ${log_readings} WHERE sensor_type = 'accelerometer')
SELECT 'raw' AS stage, count(*) AS row_count, count(record_value) AS valued_count FROM sensor_topic
UNION ALL SELECT 'filtered', count(*), count(time_ns) FROM filtered
UNION ALL SELECT 'magnitude', count(*), count(x + y + z) FROM filtered
UNION ALL SELECT 'windowed', count(*), count(avg_magnitude) FROM ${detected:filtered}
