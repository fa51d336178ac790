SELECT partition_id, log_offset, transaction_id, account_number, transaction_date, amount,
       sum(amount) OVER so_far AS running_total
FROM ${distinct_topic_transactions}
WINDOW so_far AS (
    PARTITION BY account_number
    ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST, partition_id, log_offset
)
