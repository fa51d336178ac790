SELECT partition_id, log_offset, transaction_id, account_number, products_list, total_price_spent, total_quantity_bought
FROM ${message_summary} LEFT JOIN ${committed_positions} USING (partition_id)
WHERE saved_offset IS NULL OR log_offset >= saved_offset
