-- The labelled windows that end at least ten seconds before the newest accelerometer reading.
SELECT *
FROM ${detected:$input}
WHERE epoch(event_timestamp) + 10 <= (SELECT max(time_ns)::DOUBLE / 1e9 FROM $input WHERE sensor_type = 'accelerometer')
