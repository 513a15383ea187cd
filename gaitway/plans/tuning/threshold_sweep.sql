WITH counts AS (
    SELECT profile_id, given, count(*) AS n, count(*) FILTER (given <> activity) AS changed
    FROM (
        SELECT *, CASE WHEN avg_magnitude < stationary_below THEN 'stationary'
                       WHEN avg_magnitude < walking_below THEN 'walking'
                       WHEN avg_magnitude < running_below THEN 'running' ELSE 'sprinting' END AS given
        FROM ${stored_windows}, band_profiles)
    GROUP BY ALL
)
SELECT profile_id, given AS activity, coalesce(n, 0) AS window_count,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY profile_id) AS share, coalesce(changed, 0) AS changed_count
FROM (SELECT profile_id, unnest(['stationary', 'walking', 'running', 'sprinting']) AS given FROM band_profiles)
LEFT JOIN counts USING (profile_id, given)
