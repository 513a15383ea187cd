WITH centred AS (
    SELECT *, magnitude - avg(magnitude) OVER b AS swing, (time_ns - block::HUGEINT * 10000000000) / 1e9 AS t
    FROM (SELECT *, time_ns // 10000000000 - (time_ns % 10000000000 < 0)::INT AS block FROM ${signal})
    WINDOW b AS (PARTITION BY session_id, device_id, block)
    QUALIFY count(*) OVER b >= 80 AND max(magnitude) OVER b - min(magnitude) OVER b > 0.01
)
SELECT session_id, device_id, make_timestamp((block + 1) * 10000000) AS block_end, count(*) AS sample_count,
       f AS frequency_hz,
       2 * sqrt(sum(swing * cos(2 * pi() * f * t)) ^ 2 + sum(swing * sin(2 * pi() * f * t)) ^ 2) / count(*) AS amplitude
FROM (SELECT *, unnest(range(5, 41)) / 10 AS f FROM centred)
GROUP BY session_id, device_id, block, f
QUALIFY row_number() OVER (PARTITION BY session_id, device_id, block ORDER BY amplitude DESC, f) = 1
