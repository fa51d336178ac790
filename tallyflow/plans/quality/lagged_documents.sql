-- The dated documents, each with the days by which it lags behind the newest date seen up to its arrival.
SELECT received_at, amount,
       (max(transaction_date) OVER (ORDER BY received_at, doc_id) - transaction_date)::INTEGER AS lag_days
FROM ${cleaned_documents}
WHERE transaction_date IS NOT NULL
