-- The first landed delivery of each transaction that has a type and items.
SELECT * FROM ${cleaned_documents}
WHERE transaction_type IS NOT NULL AND len(transaction_items) > 0
QUALIFY row_number() OVER (
    PARTITION BY merchant_name, transaction_date, amount, transaction_id ORDER BY received_at, doc_id
) = 1
