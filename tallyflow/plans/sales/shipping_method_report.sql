SELECT * EXCLUDE (leads), leads[(len(leads) + 1) // 2] AS median_lead_days,
       leads[(9 * len(leads) + 9) // 10] AS p90_lead_days
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS month, shipping_method, count(*) AS transaction_count,
           avg(shipping_cost) FILTER (isfinite(shipping_cost)) AS avg_shipping_cost,
           count(*) - count(lead_days) AS no_estimate_count, count(*) FILTER (lead_days < 0) AS impossible_count,
           list(lead_days ORDER BY lead_days) FILTER (lead_days >= 0) AS leads
    FROM (SELECT *, (estimated_delivery - transaction_date)::INTEGER AS lead_days FROM stored_transactions)
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
