SELECT date_trunc('month', transaction_date)::DATE AS month, merchant_category,
       round(coalesce(sum(if(NOT isnan(amount), amount, 0)), 0), 2) AS total_amount, count(*) AS transaction_count
FROM ${compact_change_log}
GROUP BY ALL
