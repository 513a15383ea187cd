WITH positional_envelopes AS (
    SELECT doc ->> 'messageId' AS message_id, session_id, device_id,
           list_transform(json_extract(doc, '$.sensorReadings[*]'), lambda item: {
               'sensor_name': item ->> 'name',
               'time_ms': try_cast(item ->> 'timestamp' AS BIGINT),
               'axes': try_cast(json_extract(item, 'values') AS DOUBLE[])}) AS sensor_readings
    FROM ${requests}
)
SELECT * FROM ${positional_readings}
