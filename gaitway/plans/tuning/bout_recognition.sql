WITH inside AS (
    SELECT m.mark_id, m.session_id, m.device_id, m.marked_activity, epoch_us(m.started_at) AS started,
           epoch_us(w.event_timestamp) AS window_end, w.activity = m.marked_activity AS hit
    FROM activity_marks AS m
    LEFT JOIN ${detected:readings} AS w
      ON w.session_id = m.session_id AND w.device_id = m.device_id
     AND epoch_us(w.event_timestamp) > epoch_us(m.started_at) AND epoch_us(w.event_timestamp) <= epoch_us(m.ended_at)
    WHERE m.session_id IS NOT NULL AND m.device_id IS NOT NULL AND m.marked_activity IS NOT NULL
      AND m.ended_at > m.started_at
)
SELECT mark_id, session_id, device_id, marked_activity, count(window_end) AS window_count,
       count(*) FILTER (hit) AS hit_count,
       count(*) FILTER (hit AND since_last IS DISTINCT FROM 2000000) AS fragment_count,
       min(window_end - started) FILTER (hit) // 1000 AS onset_ms
FROM (SELECT *, window_end - lag(window_end) OVER (PARTITION BY mark_id, hit ORDER BY window_end) AS since_last
      FROM inside)
GROUP BY ALL
