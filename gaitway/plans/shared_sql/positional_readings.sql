-- The positional envelopes as standard readings.
SELECT CASE WHEN regexp_full_match(trim(message_id, ' '), '[+-]?[0-9]+') THEN try_cast(message_id AS BIGINT)
       END AS message_id,
       session_id, device_id, item.sensor_name AS sensor_type,
       item.axes[1] AS x, item.axes[2] AS y, item.axes[3] AS z, NULL::INT AS accuracy,
       try_cast(item.time_ms::HUGEINT * 1000000 AS BIGINT) AS time_ns, item_index
FROM (
    SELECT *, unnest(sensor_readings) AS item, unnest(range(len(sensor_readings)))::INT AS item_index
    FROM positional_envelopes)
WHERE item IS NOT NULL
