WITH firsts AS (
    SELECT * FROM transaction_docs
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, doc_id) = 1
)
SELECT d.transaction_id AS deposit_id, o.transaction_id AS outflow_id, account_number, currency, amount,
       d.received_at AS deposit_at, o.received_at AS outflow_at
FROM firsts d JOIN firsts o USING (account_number, currency, amount)
WHERE isfinite(amount) AND amount > 0
  AND d.transaction_type = 'deposit' AND o.transaction_type IN ('withdrawal', 'transfer')
  AND o.received_at BETWEEN d.received_at AND d.received_at + INTERVAL 60 MINUTES
