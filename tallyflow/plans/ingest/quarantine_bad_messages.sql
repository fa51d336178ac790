SELECT partition_id, log_offset, m.received_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN d.received_at IS NULL THEN 'malformed'
            WHEN coalesce(len(transaction_items), 0) = 0 THEN 'no_items'
            WHEN transaction_type IS NULL THEN 'no_type'
            WHEN transaction_id IS NULL THEN 'no_id'
            WHEN lower(transaction_id) IS DISTINCT FROM try_cast(transaction_id AS UUID)::VARCHAR THEN 'bad_id'
       END AS reason,
       transaction_id, value
FROM topic_messages m LEFT JOIN ${decode_messages} d USING (partition_id, log_offset)
WHERE reason IS NOT NULL
