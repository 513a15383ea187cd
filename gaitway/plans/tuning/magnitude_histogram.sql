WITH counts AS (
    SELECT floor(least(avg_magnitude, 40) * 2)::INT AS bin_index, count(*) AS n
    FROM ${stored_windows}
    WHERE isfinite(avg_magnitude) AND avg_magnitude >= 0
    GROUP BY ALL
)
SELECT bin_index, bin_index / 2 AS bin_from, coalesce(n, 0) AS window_count,
       sum(coalesce(n, 0)) OVER (ORDER BY bin_index) / sum(n) OVER () AS cumulative_share
FROM (SELECT range::INT AS bin_index FROM range(81)) LEFT JOIN counts USING (bin_index)
