SELECT merchant_name, sum(amount) AS total_amount, count(transaction_id) AS transaction_count
FROM ${distinct_landed_transactions}
GROUP BY merchant_name
