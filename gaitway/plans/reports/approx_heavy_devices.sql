SELECT device_id, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_count
FROM readings
WHERE device_id IS NOT NULL
GROUP BY device_id
QUALIFY 100 * estimated_count >= total_count
