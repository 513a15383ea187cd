-- The reading log, decoded.
SELECT partition_id, log_offset, make_timestamp(epoch_us(log_time))::DATE AS log_date, doc IS NOT NULL AS readable,
       CASE WHEN json_type(doc, 'messageId') LIKE '%INT' THEN try_cast(doc ->> 'messageId' AS BIGINT) END AS message_id,
       doc ->> 'sessionId' AS session_id,
       doc ->> 'deviceId' AS device_id,
       doc ->> 'sensorType' AS sensor_type,
       try_cast((doc -> 'x')::VARCHAR AS DOUBLE) AS x,
       try_cast((doc -> 'y')::VARCHAR AS DOUBLE) AS y,
       try_cast((doc -> 'z')::VARCHAR AS DOUBLE) AS z,
       CASE WHEN json_type(doc, 'accuracy') LIKE '%INT' THEN try_cast(doc ->> 'accuracy' AS INT) END AS accuracy,
       CASE WHEN json_type(doc, 'timestamp') LIKE '%INT' THEN try_cast(doc ->> 'timestamp' AS BIGINT) END AS time_ns
FROM ${log_documents}
