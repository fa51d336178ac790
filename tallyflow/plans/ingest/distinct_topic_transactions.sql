-- The first delivery of each transaction on the topic.
SELECT * FROM ${topic_transactions}
QUALIFY row_number() OVER (
    PARTITION BY merchant_name, transaction_date, amount, transaction_id ORDER BY received_at, partition_id, log_offset
) = 1
