SELECT received_at::DATE AS arrival_date, count(*) AS document_count, count(*) FILTER (lag_days >= 2) AS late_count,
       coalesce(sum(amount) FILTER (lag_days >= 2), 0) AS late_amount, max(lag_days) AS max_lag_days
FROM ${lagged_documents}
GROUP BY ALL
