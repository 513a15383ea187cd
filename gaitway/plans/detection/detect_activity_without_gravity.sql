WITH centred AS (
    SELECT event_timestamp, session_id, device_id, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy,
           z - avg(z) OVER w AS dz
    FROM ${in_windows:readings}
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
    WINDOW w AS (PARTITION BY event_timestamp, session_id, device_id)
), means AS (
    SELECT event_timestamp, session_id, device_id, count(*) AS reading_count,
           avg(sqrt(dx * dx + dy * dy + dz * dz)) AS avg_magnitude
    FROM centred
    GROUP BY ALL
)
SELECT event_timestamp, session_id, device_id, reading_count, avg_magnitude AS dynamic_magnitude, activity
FROM ${labelled:means}
