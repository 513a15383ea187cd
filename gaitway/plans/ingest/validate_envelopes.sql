SELECT request_id, message_id, session_id, device_id, accepted,
       len(items)::INT AS sent_count, coalesce(kept, 0)::INT AS published_count
FROM ${requests}
LEFT JOIN (SELECT request_id, count(*) AS kept FROM ${payload_items} WHERE published GROUP BY ALL) USING (request_id)
