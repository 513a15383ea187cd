WITH sent AS (SELECT * FROM ${payload_items} WHERE published),
ranked AS (
    SELECT *, count(*) OVER d AS device_windows,
           row_number() OVER (d ORDER BY event_timestamp DESC, session_id DESC NULLS LAST) AS recency
    FROM ${finished:sent}
    WINDOW d AS (PARTITION BY device_id)
)
SELECT device_id, activity, count(*) AS window_count, count(*) / min(device_windows) AS share,
       max(event_timestamp) AS last_seen, min(recency) = 1 AS is_current
FROM ranked
GROUP BY device_id, activity
