SELECT doc_id, received_at, transaction_id, account_number, amount
FROM transaction_docs
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY received_at, doc_id)
QUALIFY transaction_id IS NULL OR (received_at <= lag(received_at) OVER in_order + INTERVAL 24 HOURS) IS NOT TRUE
