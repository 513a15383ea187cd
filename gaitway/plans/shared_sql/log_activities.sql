-- The valid records of the activity log, decoded.
SELECT * EXCLUDE (doc, measures), measures[1] AS confidence, measures[2] AS avg_magnitude
FROM (
    SELECT log_offset, log_time, doc,
           try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S') AS event_timestamp,
           doc ->> 'sessionId' AS session_id,
           doc ->> 'deviceId' AS device_id,
           doc ->> 'activity' AS activity,
           list_transform([(doc -> 'confidence')::VARCHAR, (doc -> 'avg_magnitude')::VARCHAR],
               lambda v: try_cast(regexp_replace(v, '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE)) AS measures
    FROM (SELECT *, try_cast(record_value AS JSON) AS doc FROM activity_topic))
WHERE json_type(doc, 'activity') = 'VARCHAR' AND strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') = (doc ->> 'timestamp')
