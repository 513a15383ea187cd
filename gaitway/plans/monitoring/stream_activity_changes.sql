WITH changes AS (
    SELECT *
    FROM ${accepted_activities}
    QUALIFY activity IS DISTINCT FROM lag(activity) OVER (PARTITION BY session_id, device_id ORDER BY log_offset)
)
SELECT session_id, device_id, moment AS event_timestamp, activity,
       lag(activity) OVER s AS previous_activity, lag(moment) OVER s AS previous_since
FROM changes
WINDOW s AS (PARTITION BY session_id, device_id ORDER BY log_offset)
