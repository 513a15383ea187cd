-- The rows that are newer than every earlier row of their session.
SELECT log_offset, make_timestamp(epoch_us(event_timestamp)) AS moment, session_id, device_id, activity
FROM (SELECT DISTINCT log_offset, event_timestamp, session_id, device_id, activity FROM activities)
QUALIFY coalesce(event_timestamp > max(event_timestamp) OVER (
    PARTITION BY session_id, device_id ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
