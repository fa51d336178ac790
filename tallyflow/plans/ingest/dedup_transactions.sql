SELECT doc_id, received_at, transaction_id, merchant_name, transaction_date, amount,
       account_number, transaction_type, merchant_category, count(*) OVER copies AS copy_count
FROM ${cleaned_documents}
WINDOW copies AS (PARTITION BY merchant_name, transaction_date, amount, transaction_id)
QUALIFY row_number() OVER (copies ORDER BY received_at, doc_id) = 1
