-- Each partition's last committed position.
SELECT partition_id, arg_max(next_offset, saved_at) AS saved_offset
FROM consumer_offsets
WHERE is_committed
GROUP BY ALL
