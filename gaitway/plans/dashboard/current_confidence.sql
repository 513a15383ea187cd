WITH kept AS ${stored_windows}
SELECT device_id, event_timestamp, confidence FROM ${newest_windows:kept}
