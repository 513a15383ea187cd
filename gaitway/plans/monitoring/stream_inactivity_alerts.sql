WITH flagged AS (
    SELECT *, activity <> lag(activity) OVER s OR moment > lag(moment) OVER s + INTERVAL 2 SECOND AS starts
    FROM ${accepted_activities}
    WINDOW s AS (PARTITION BY session_id, device_id ORDER BY log_offset)
)
SELECT session_id, device_id, min(moment) OVER r AS rest_start, moment AS alert_at, log_offset
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY session_id, device_id ORDER BY log_offset) AS rest
      FROM flagged)
WHERE activity = 'stationary'
WINDOW r AS (PARTITION BY session_id, device_id, rest ORDER BY log_offset)
QUALIFY row_number() OVER r = 30
