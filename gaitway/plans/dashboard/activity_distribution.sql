WITH kept AS ${stored_windows}
SELECT *, window_count / sum(window_count) OVER (PARTITION BY scope, device_id) AS share
FROM (
    SELECT 'device' AS scope, device_id, activity, count(*) AS window_count FROM kept GROUP BY device_id, activity
    UNION ALL
    SELECT 'fleet', NULL, activity, count(*) FROM kept GROUP BY activity)
