WITH gaps AS (
    SELECT partition_id, saved_offset, log_offset - 1 AS last_missing,
           coalesce(lag(log_offset) OVER (PARTITION BY partition_id ORDER BY log_offset) + 1, saved_offset)
               AS first_missing
    FROM topic_messages LEFT JOIN ${committed_positions} USING (partition_id)
)
SELECT partition_id, first_missing, last_missing, last_missing - first_missing + 1 AS missing_count,
       CASE WHEN saved_offset > last_missing THEN 0
            WHEN saved_offset > first_missing THEN last_missing - saved_offset + 1
            ELSE missing_count
       END AS unread_count
FROM gaps
WHERE first_missing <= last_missing
