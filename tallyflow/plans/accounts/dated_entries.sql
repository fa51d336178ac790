-- The stored transactions that have an account and a date, with their month and with null or NaN amounts as 0.
SELECT * REPLACE (if(NOT isnan(amount), amount, 0) AS amount), date_trunc('month', transaction_date)::DATE AS month
FROM stored_transactions
WHERE account_number IS NOT NULL AND transaction_date IS NOT NULL
