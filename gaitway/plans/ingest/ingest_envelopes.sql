SELECT request_id, item_index,
       sha1(coalesce(time_ns::VARCHAR, 'None') || '-' || coalesce(sensor_type, 'None')) AS record_key,
       message_id, session_id, device_id, sensor_type, x, y, z, accuracy, time_ns
FROM ${payload_items}
WHERE published
