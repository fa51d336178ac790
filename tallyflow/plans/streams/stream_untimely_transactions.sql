SELECT partition_id, log_offset, received_at, transaction_id, account_number, transaction_date, amount,
       (received_at::DATE - transaction_date)::INTEGER AS days_late
FROM ${topic_transactions}
WHERE transaction_date IS NULL OR days_late NOT IN (0, 1)
