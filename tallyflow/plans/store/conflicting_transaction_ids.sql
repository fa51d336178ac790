WITH variants AS (
    SELECT lower(transaction_id) AS id, count(*) AS variant_count FROM ${transaction_summary} GROUP BY id
)
SELECT id AS transaction_id, variant_count, count(*) AS message_count,
       min(amount) AS min_amount, max(amount) AS max_amount,
       last(amount ORDER BY received_at, partition_id, log_offset) AS last_amount,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ${topic_transactions} t JOIN variants ON id = lower(t.transaction_id)
WHERE variant_count >= 2
GROUP BY id, variant_count
