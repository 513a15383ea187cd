WITH messages AS (
    SELECT session_id, device_id, message_id, min(received_at) AS arrived, count(DISTINCT received_at) AS arrivals
    FROM readings WHERE message_id IS NOT NULL GROUP BY ALL
), ordered AS (
    SELECT *, lag(message_id) OVER s AS greater, min(arrived) OVER s AS earliest_from_here
    FROM messages
    WINDOW s AS (PARTITION BY session_id, device_id ORDER BY message_id DESC)
)
SELECT session_id, device_id, min(message_id) AS first_message, max(message_id) AS last_message,
       count(*) AS message_count,
       try_cast(max(message_id)::HUGEINT - min(message_id) + 1 - count(*) AS BIGINT) AS missing_count,
       count(*) FILTER (greater::HUGEINT - message_id > 1) AS gap_count, count(*) FILTER (arrivals > 1) AS resent_count,
       count(*) FILTER (earliest_from_here < arrived) AS overtaken_count
FROM ordered
GROUP BY ALL
