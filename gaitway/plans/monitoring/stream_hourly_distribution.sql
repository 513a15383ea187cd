SELECT *, window_count / sum(window_count) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, activity, count(*) AS window_count
    FROM ${stored_windows}
    GROUP BY ALL)
