WITH stops AS (
    SELECT request_id, 'payload[' || min(item_index) || ']' AS place, arg_min(item, item_index) AS item
    FROM ${payload_items}
    WHERE NOT published
    GROUP BY request_id
), faults AS (
    -- A fault is its place, the key that is absent there, and the shape that was expected there.
    SELECT request_id, len(items) AS sent_count, CASE
        WHEN doc IS NULL THEN ['body', NULL, 'object']
        WHEN NOT json_exists(doc, 'messageId') THEN ['body', 'messageId']
        WHEN NOT json_exists(doc, 'sessionId') THEN ['body', 'sessionId']
        WHEN NOT json_exists(doc, 'deviceId') THEN ['body', 'deviceId']
        WHEN NOT json_exists(doc, 'payload') THEN ['body', 'payload']
        WHEN NOT accepted THEN ['payload', NULL, 'array']
        WHEN place IS NULL THEN NULL
        WHEN json_type(item) <> 'OBJECT' THEN [place, NULL, 'object']
        WHEN NOT json_exists(item, 'name') THEN [place, 'name']
        WHEN NOT json_exists(item, 'values') THEN [place, 'values']
        WHEN json_type(item, 'values') <> 'OBJECT' THEN [place || '.values', NULL, 'object']
        WHEN NOT json_exists(item, '$.values.x') THEN [place || '.values', 'x']
        WHEN NOT json_exists(item, '$.values.y') THEN [place || '.values', 'y']
        WHEN NOT json_exists(item, '$.values.z') THEN [place || '.values', 'z']
        WHEN NOT json_exists(item, 'accuracy') THEN [place, 'accuracy']
        ELSE [place, 'time'] END AS fault
    FROM ${requests} LEFT JOIN stops USING (request_id)
)
SELECT request_id, if(fault IS NULL, 'success', 'error') AS status,
       if(fault IS NULL, sent_count, NULL)::INT AS processed_readings, fault[2] AS missing_key,
       fault[1] || coalesce(' lacks ''' || fault[2] || '''', ' is not a JSON ' || fault[3]) AS message
FROM faults
