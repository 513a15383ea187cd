SELECT hour_start, n AS record_count, sorted[(n * 50 + 99) // 100] AS p50_ms, sorted[(n * 95 + 99) // 100] AS p95_ms,
       sorted[(n * 99 + 99) // 100] AS p99_ms, sorted[n] AS max_ms
FROM (
    SELECT date_trunc('hour', make_timestamp(epoch_us(log_time))) AS hour_start, count(*) AS n,
           list_sort(list(floor((epoch_us(log_time) - epoch_us(event_timestamp)) / 1000)::BIGINT)) AS sorted
    FROM ${log_activities}
    GROUP BY ALL)
