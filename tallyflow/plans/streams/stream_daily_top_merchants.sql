SELECT *, (row_number() OVER (PARTITION BY transaction_date ORDER BY transaction_count DESC, merchant_name))::INTEGER
           AS merchant_rank
FROM (
    SELECT transaction_date, merchant_name, count(DISTINCT transaction_id) AS transaction_count
    FROM ${distinct_landed_transactions}
    WHERE transaction_id IS NOT NULL AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY merchant_rank <= 10
