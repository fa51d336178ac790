-- The last landed document of each transaction id.
SELECT * FROM transaction_docs
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, doc_id DESC) = 1
