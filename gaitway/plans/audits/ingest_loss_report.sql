WITH counted AS (
    SELECT *, len(items) AS sent, coalesce(kept, 0) AS published
    FROM ${requests}
    LEFT JOIN (SELECT request_id, count(*) AS kept FROM ${payload_items} WHERE published GROUP BY ALL)
        USING (request_id)
)
SELECT received_at::DATE AS received_date, device_id, count(*) AS request_count,
       count(*) FILTER (NOT accepted OR published < sent) AS failed_count, sum(sent)::BIGINT AS sent_count,
       sum(published)::BIGINT AS published_count, sum(sent - published)::BIGINT AS lost_count
FROM counted
GROUP BY ALL
