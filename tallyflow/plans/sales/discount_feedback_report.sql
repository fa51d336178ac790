SELECT merchant_category, currency, discount_applied, count(*) AS transaction_count,
       avg(basket) FILTER (isfinite(basket)) AS avg_basket_value,
       count(customer_feedback) AS answered_count, avg(customer_feedback::INTEGER) AS feedback_rate
FROM (
    SELECT *, list_sum(list_transform(transaction_items, lambda item: item.quantity * item.unit_price)) AS basket
    FROM ${latest_documents}
)
WHERE transaction_type IS NOT NULL AND len(transaction_items) > 0
GROUP BY ALL
