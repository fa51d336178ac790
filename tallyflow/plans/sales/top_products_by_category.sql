SELECT *, (row_number() OVER (PARTITION BY merchant_category, currency ORDER BY revenue DESC, product_name))::INTEGER
           AS product_rank
FROM (
    SELECT merchant_category, currency, item.product_name, round(sum(item.quantity * item.unit_price), 2) AS revenue,
           sum(item.quantity)::BIGINT AS units_sold, count(DISTINCT transaction_id) AS transaction_count
    FROM (SELECT *, unnest(transaction_items) AS item FROM ${latest_documents})
    WHERE item.product_name IS NOT NULL AND item.quantity > 0 AND isfinite(item.unit_price)
    GROUP BY ALL
)
QUALIFY product_rank <= 10
