WITH kept AS ${stored_windows}
SELECT a.activity AS from_activity, b.activity AS to_activity, count(*) AS transition_count,
       count(DISTINCT a.device_id) AS device_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.activity) AS probability
FROM kept AS a JOIN kept AS b
  ON a.session_id IS NOT DISTINCT FROM b.session_id AND a.device_id IS NOT DISTINCT FROM b.device_id
 AND b.event_timestamp = a.event_timestamp + INTERVAL 2 SECOND
GROUP BY a.activity, b.activity
