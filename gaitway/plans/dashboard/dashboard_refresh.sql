WITH kept AS ${stored_windows},
totals AS (
    SELECT device_id, count(*) AS window_count, avg(avg_magnitude) FILTER (isfinite(avg_magnitude)) AS mean_magnitude
    FROM kept GROUP BY ALL
), runs AS (
    SELECT device_id, count(*) AS run_count FROM ${timeline} GROUP BY ALL
), tops AS (
    SELECT device_id, activity AS top_activity, count(*) AS top_count
    FROM kept GROUP BY device_id, activity
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, activity) = 1
)
SELECT n.device_id, event_timestamp AS last_seen, activity AS current_activity, confidence AS current_confidence,
       window_count, mean_magnitude, run_count, top_activity, top_count / window_count AS top_share
FROM ${newest_windows:kept} AS n
JOIN totals ON totals.device_id IS NOT DISTINCT FROM n.device_id
JOIN runs ON runs.device_id IS NOT DISTINCT FROM n.device_id
JOIN tops ON tops.device_id IS NOT DISTINCT FROM n.device_id
