SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY active_seconds DESC, device_id)::INT AS place,
       device_id, active_seconds
FROM (
    SELECT event_timestamp::DATE AS event_date, device_id, 2 * count(DISTINCT event_timestamp) AS active_seconds
    FROM ${stored_windows}
    WHERE device_id IS NOT NULL AND isfinite(avg_magnitude) AND activity IN ('walking', 'running', 'sprinting')
    GROUP BY ALL)
QUALIFY place <= 10
