WITH finite AS (SELECT * FROM readings WHERE isfinite(x) AND isfinite(y) AND isfinite(z)),
detected AS ${detected:finite},
judged AS ${marked:detected},
candidates AS (
    SELECT range / 4 AS cut,
           count(*) FILTER (marked_activity = 'stationary') AS stationary,
           count(*) FILTER (marked_activity = 'walking') AS walking,
           count(*) FILTER (marked_activity = 'running') AS running,
           count(*) FILTER (marked_activity = 'sprinting') AS sprinting
    FROM range(1, 161) LEFT JOIN judged ON avg_magnitude < range / 4
    GROUP BY range
)
SELECT a.cut AS stationary_below, b.cut AS walking_below, c.cut AS running_below,
       (SELECT count(*) FROM judged) AS window_count,
       a.stationary + b.walking - a.walking + c.running - b.running - c.sprinting
           + (SELECT count(*) FROM judged WHERE marked_activity = 'sprinting') AS correct_count,
       (SELECT count(*) FROM ${labelled:judged} WHERE activity = marked_activity) AS standard_correct_count
FROM candidates AS a JOIN candidates AS b ON a.cut < b.cut JOIN candidates AS c ON b.cut < c.cut
ORDER BY correct_count DESC, a.cut, b.cut, c.cut
LIMIT 1
