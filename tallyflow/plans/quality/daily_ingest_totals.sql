WITH classified AS (
    SELECT m.received_at::DATE AS arrival_date, k.amount, len(k.transaction_items) AS items,
           CASE WHEN d.received_at IS NULL THEN 'unreadable'
                WHEN coalesce(len(d.transaction_items), 0) = 0 THEN 'no_items'
                WHEN d.transaction_type IS NULL THEN 'no_type'
                WHEN k.received_at IS NULL THEN 'duplicate'
                ELSE 'kept'
           END AS outcome
    FROM topic_messages m
    LEFT JOIN ${decode_messages} d USING (partition_id, log_offset)
    LEFT JOIN ${distinct_topic_transactions} k USING (partition_id, log_offset)
)
SELECT arrival_date, count(*) AS message_count,
       count(*) FILTER (outcome = 'unreadable') AS unreadable_count,
       count(*) FILTER (outcome = 'no_items') AS no_items_count,
       count(*) FILTER (outcome = 'no_type') AS no_type_count,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_count,
       count(*) FILTER (outcome = 'kept') AS kept_count,
       coalesce(sum(amount), 0) AS kept_amount,
       coalesce(sum(items), 0)::BIGINT AS kept_items
FROM classified
GROUP BY arrival_date
