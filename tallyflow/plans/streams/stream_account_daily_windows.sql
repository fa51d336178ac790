WITH timely AS (
    SELECT * FROM ${topic_transactions}
    WHERE received_at::DATE - transaction_date IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY merchant_name, transaction_date, amount, transaction_id
        ORDER BY received_at, partition_id, log_offset
    ) = 1
)
SELECT transaction_date::TIMESTAMP AS window_start, (transaction_date + 1)::TIMESTAMP AS window_end, account_number,
       sum(amount) AS total_amount, avg(amount) AS avg_amount, count(transaction_id) AS transaction_count
FROM timely
WHERE transaction_date + 2 <= (SELECT max(transaction_date) FROM timely)
GROUP BY ALL
