SELECT request_id, item_index, message_id, session_id, device_id, sensor_type, x, y, z, accuracy, time_ns
FROM ${payload_items}
WHERE usable AND NOT published
