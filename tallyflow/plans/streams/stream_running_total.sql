SELECT doc_id, transaction_id, account_number, amount,
       round(sum(amount) OVER so_far, 2) AS running_total, count(*) OVER so_far AS running_count
FROM ${distinct_landed_transactions}
WINDOW so_far AS (PARTITION BY account_number ORDER BY received_at, doc_id)
