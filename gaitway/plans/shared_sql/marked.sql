-- The windows whose enclosing marks agree on one label.
SELECT w.event_timestamp, session_id, device_id, w.avg_magnitude, min(marked_activity) AS marked_activity
FROM $input AS w JOIN activity_marks AS m USING (session_id, device_id)
WHERE epoch_us(started_at) <= epoch_us(w.event_timestamp) - 10000000
  AND epoch_us(ended_at) >= epoch_us(w.event_timestamp)
GROUP BY ALL
HAVING count(DISTINCT m.marked_activity) = 1
