SELECT transaction_date::TIMESTAMP AS window_start, (transaction_date + 1)::TIMESTAMP AS window_end, account_number,
       sum(amount) AS total_amount, avg(amount) AS avg_amount, count(transaction_id) AS transaction_count
FROM ${distinct_topic_transactions}
WHERE transaction_date IS NOT NULL
GROUP BY ALL
