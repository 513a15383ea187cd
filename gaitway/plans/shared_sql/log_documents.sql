-- The reading log, with each value as doc if it is a JSON object in UTF-8.
SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
FROM (SELECT *, try_cast(try(decode(record_value)) AS JSON) AS parsed FROM sensor_topic)
