WITH moments AS (
    SELECT device_id, event_timestamp,
           max(list_position(['stationary', 'walking', 'running', 'sprinting'], activity)) AS level
    FROM ${stored_windows}
    WHERE isfinite(avg_magnitude) AND activity IN ('stationary', 'walking', 'running', 'sprinting')
    GROUP BY ALL
), daily AS (
    SELECT device_id, event_timestamp::DATE AS event_date,
           2 * count(*) FILTER (level = 1) AS stationary_seconds, 2 * count(*) FILTER (level = 2) AS walking_seconds,
           2 * count(*) FILTER (level = 3) AS running_seconds, 2 * count(*) FILTER (level = 4) AS sprinting_seconds,
           2 * count(*) FILTER (level > 1) AS active
    FROM moments
    GROUP BY ALL
), streaks AS (
    SELECT *, event_date - row_number() OVER (PARTITION BY device_id, active > 0 ORDER BY event_date)::INT AS streak
    FROM daily
)
SELECT * EXCLUDE (active, streak),
       sum(active) OVER (PARTITION BY device_id ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)::BIGINT
           AS week_active_seconds,
       if(active > 0, row_number() OVER (PARTITION BY device_id, active > 0, streak ORDER BY event_date), 0)::INT
           AS streak_days
FROM streaks
