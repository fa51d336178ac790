SELECT partition_id, log_offset, transaction_id, account_number, transaction_date, amount,
       sum(amount) OVER (PARTITION BY account_number ORDER BY transaction_date NULLS FIRST) AS running_total
FROM ${distinct_topic_transactions}
