WITH messages AS (
    SELECT *, log_offset >= coalesce(saved_offset, log_offset) AS unread
    FROM (SELECT partition_id FROM topic_messages UNION SELECT partition_id FROM consumer_offsets)
    LEFT JOIN ${committed_positions} USING (partition_id)
    LEFT JOIN topic_messages USING (partition_id)
)
SELECT partition_id, saved_offset, max(log_offset) + 1 AS end_offset, count(*) FILTER (unread) AS unread_count,
       coalesce(sum(octet_length(value)) FILTER (unread), 0)::BIGINT AS unread_bytes,
       min(received_at) FILTER (unread) AS oldest_unread_at,
       (unread_count + 499) // 500 AS catch_up_seconds
FROM messages
GROUP BY partition_id, saved_offset
