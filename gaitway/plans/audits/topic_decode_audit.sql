WITH fields AS (
    SELECT log_time, doc,
           unnest(['messageId', 'sessionId', 'deviceId', 'sensorType', 'x', 'y', 'z', 'accuracy', 'timestamp'])
               AS field_name
    FROM ${log_documents}
), typed AS (
    SELECT *, json_type(doc, field_name) AS kind, doc ->> field_name AS content FROM fields
)
SELECT make_timestamp(epoch_us(log_time))::DATE AS log_date, field_name,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'NULL' THEN 'null'
            WHEN CASE WHEN field_name IN ('x', 'y', 'z') THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      WHEN field_name = 'accuracy' THEN kind LIKE '%INT' AND try_cast(content AS INT) IS NOT NULL
                      WHEN field_name IN ('messageId', 'timestamp')
                          THEN kind LIKE '%INT' AND try_cast(content AS BIGINT) IS NOT NULL
                      ELSE kind = 'VARCHAR' END THEN 'ok'
            ELSE 'mistyped' END AS verdict,
       count(*) AS record_count
FROM typed
GROUP BY ALL
