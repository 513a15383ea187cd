SELECT DATE '1970-01-01' + floor(floor(time_ns::DOUBLE / 1e9) / 86400)::INT AS event_date, device_id, sensor_type,
       count(*) AS reading_count, min(time_ns) AS first_ns, max(time_ns) AS last_ns
FROM ${payload_items}
WHERE published
GROUP BY ALL
