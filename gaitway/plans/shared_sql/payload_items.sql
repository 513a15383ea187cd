-- The elements of accepted envelopes as readings, with whether they are usable and whether ingest publishes them.
SELECT *, bool_and(usable AND json_exists(item, 'accuracy'))
       OVER (PARTITION BY request_id ORDER BY item_index) AS published
FROM (
    SELECT *,
           list_has_all(json_keys(item), ['name', 'time', 'values'])
               AND list_has_all(json_keys(item, 'values'), ['x', 'y', 'z']) AS usable,
           item ->> 'name' AS sensor_type,
           try_cast((item -> '$.values.x')::VARCHAR AS DOUBLE) AS x,
           try_cast((item -> '$.values.y')::VARCHAR AS DOUBLE) AS y,
           try_cast((item -> '$.values.z')::VARCHAR AS DOUBLE) AS z,
           CASE WHEN json_type(item, 'accuracy') LIKE '%INT' THEN try_cast(item ->> 'accuracy' AS INT) END AS accuracy,
           CASE WHEN json_type(item, 'time') LIKE '%INT' THEN try_cast(item ->> 'time' AS BIGINT) END AS time_ns
    FROM (
        SELECT request_id, message_id, session_id, device_id,
               unnest(items) AS item, unnest(range(len(items)))::INT AS item_index
        FROM ${requests}
        WHERE accepted))
