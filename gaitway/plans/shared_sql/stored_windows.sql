-- Each window of the activity table once, as last sent.
SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp)
FROM activities
QUALIFY row_number() OVER (PARTITION BY event_timestamp, session_id, device_id ORDER BY log_offset DESC) = 1
