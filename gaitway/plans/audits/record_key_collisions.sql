SELECT decode(record_key) AS key_text, count(*) AS record_count, count(DISTINCT doc ->> 'deviceId') AS device_count,
       count(DISTINCT record_value) AS value_count
FROM ${log_documents}
WHERE record_key IS NOT NULL AND json_type(doc, 'deviceId') = 'VARCHAR'
GROUP BY record_key
HAVING device_count > 1
