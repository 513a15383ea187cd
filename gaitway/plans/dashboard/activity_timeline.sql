SELECT *, 2 * window_count AS duration_seconds FROM ${timeline}
