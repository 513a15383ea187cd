-- Rows with the label and confidence that the standard limits give their avg_magnitude.
SELECT * EXCLUDE (band),
       ['stationary', 'walking', 'running', 'sprinting'][band] AS activity,
       [0.95, 0.85, 0.75, 0.70][band]::DOUBLE AS confidence
FROM (
    SELECT *, CASE WHEN avg_magnitude < 2 THEN 1 WHEN avg_magnitude < 8 THEN 2 WHEN avg_magnitude < 20 THEN 3
                   ELSE 4 END AS band
    FROM $input)
