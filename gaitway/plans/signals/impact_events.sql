WITH impacts AS (
    SELECT *, count(*) OVER aftermath AS still_count, avg(magnitude) OVER aftermath AS still_magnitude
    FROM ${signal}
    WINDOW aftermath AS (PARTITION BY session_id, device_id ORDER BY time_ns::HUGEINT
                         RANGE BETWEEN 2000000000 FOLLOWING AND 7000000000 FOLLOWING)
    QUALIFY magnitude >= 30 AND still_count >= 3 AND max(magnitude) OVER aftermath < 2
)
SELECT *
FROM impacts
QUALIFY coalesce(time_ns::HUGEINT - lag(time_ns)
    OVER (PARTITION BY session_id, device_id ORDER BY time_ns) > 2000000000, true)
