SELECT currency, grouping(month, merchant_category, transaction_type)::INTEGER AS rolled_up,
       month, merchant_category, transaction_type, count(*) AS transaction_count,
       sum(paid) AS total_amount, avg(paid) AS avg_amount, count(DISTINCT account_number) AS account_count
FROM (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month, if(NOT isnan(amount), amount, 0) AS paid
    FROM stored_transactions
)
GROUP BY currency, CUBE (month, merchant_category, transaction_type)
