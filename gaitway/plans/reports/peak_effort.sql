WITH flagged AS (
    SELECT *, event_timestamp <> lag(event_timestamp) OVER (PARTITION BY session_id, device_id ORDER BY event_timestamp)
                                 + INTERVAL 2 SECOND AS starts
    FROM ${stored_windows}
    WHERE isfinite(avg_magnitude)
), efforts AS (
    SELECT device_id, row_number() OVER u AS place,
           [avg(avg_magnitude) OVER (u ROWS 14 PRECEDING), avg(avg_magnitude) OVER (u ROWS 29 PRECEDING),
            avg(avg_magnitude) OVER (u ROWS 149 PRECEDING)] AS means
    FROM (
        SELECT *, count(*) FILTER (starts)
               OVER (PARTITION BY session_id, device_id ORDER BY event_timestamp) AS unbroken
        FROM flagged)
    WINDOW u AS (PARTITION BY session_id, device_id, unbroken ORDER BY event_timestamp)
)
SELECT device_id, span_seconds, count(*) AS stretch_count, max(effort) AS best_effort
FROM (SELECT *, unnest([30, 60, 300]) AS span_seconds, unnest(means) AS effort FROM efforts)
WHERE 2 * place >= span_seconds
GROUP BY ALL
