-- Each transaction's distinct products.
SELECT DISTINCT transaction_id, item.product_name AS product
FROM (SELECT transaction_id, unnest(transaction_items) AS item FROM ${latest_documents})
WHERE item.product_name IS NOT NULL
