-- The envelopes, parsed.
SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at, doc,
       CASE WHEN json_type(doc, 'messageId') LIKE '%INT' THEN try_cast(doc ->> 'messageId' AS BIGINT) END AS message_id,
       doc ->> 'sessionId' AS session_id,
       doc ->> 'deviceId' AS device_id,
       coalesce(list_has_all(json_keys(doc), ['messageId', 'sessionId', 'deviceId'])
                AND json_type(doc, 'payload') = 'ARRAY', false) AS accepted,
       coalesce(json_extract(doc, '$.payload[*]'), []) AS items
FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
      FROM envelopes)
