SELECT CASE WHEN json_type(item, 'name') = 'VARCHAR' THEN item ->> 'name' END AS sensor_name,
       coalesce(array_to_string(list_sort(list_distinct(json_keys(item))), ','), '') AS item_keys,
       CASE WHEN json_type(item, 'values') = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(list_distinct(json_keys(item, 'values'))), ','), '')
                END AS value_keys,
       count(*) AS item_count, count(DISTINCT request_id) AS request_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT request_id, received_at, unnest(items) AS item FROM ${requests})
WHERE json_type(item) = 'OBJECT'
GROUP BY ALL
