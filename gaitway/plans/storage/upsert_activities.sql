SELECT event_timestamp, session_id, device_id, activity, confidence, avg_magnitude, log_offset,
       CASE WHEN min(waiting) OVER w THEN 'inserted' WHEN waiting THEN 'updated' ELSE 'kept' END AS merge_action
FROM (SELECT *, false AS waiting FROM ${stored_windows} UNION ALL BY NAME SELECT *, true AS waiting
      FROM ${log_activities})
WINDOW w AS (PARTITION BY event_timestamp, session_id, device_id)
QUALIFY row_number() OVER (w ORDER BY waiting DESC, log_offset DESC) = 1
