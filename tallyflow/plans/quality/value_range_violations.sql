WITH items AS (
    SELECT doc_id, unnest(transaction_items) AS item FROM transaction_docs
), checks (doc_id, field_name, allowed) AS (
    SELECT doc_id, 'transaction_type', transaction_type IN ('deposit', 'withdrawal', 'transfer') FROM transaction_docs
    UNION ALL
    SELECT doc_id, 'currency', currency IN ('USD', 'EUR', 'GBP') FROM transaction_docs
    UNION ALL
    SELECT doc_id, 'merchant_category', merchant_category IN ('Retail', 'Food', 'Entertainment') FROM transaction_docs
    UNION ALL
    SELECT doc_id, 'shipping_method', shipping_info.shipping_method IN ('Standard', 'Express', 'Overnight')
    FROM transaction_docs
    UNION ALL
    SELECT doc_id, 'amount', amount BETWEEN 1 AND 10000 FROM transaction_docs
    UNION ALL
    SELECT doc_id, 'balance_after_transaction', balance_after_transaction BETWEEN 1000 AND 50000 FROM transaction_docs
    UNION ALL
    SELECT doc_id, 'shipping_cost', shipping_info.shipping_cost BETWEEN 5 AND 100 FROM transaction_docs
    UNION ALL
    SELECT doc_id, 'quantity', item.quantity BETWEEN 1 AND 5 FROM items
    UNION ALL
    SELECT doc_id, 'unit_price', item.unit_price BETWEEN 5 AND 500 FROM items
)
SELECT field_name, count(doc_id) AS value_count, count(doc_id) - count(allowed) AS null_count,
       count(*) FILTER (NOT allowed) AS violation_count, min(doc_id) FILTER (NOT allowed) AS example_doc_id
FROM unnest([
    'transaction_type', 'currency', 'merchant_category', 'shipping_method',
    'amount', 'balance_after_transaction', 'shipping_cost', 'quantity', 'unit_price'
]) AS fields (field_name)
LEFT JOIN checks USING (field_name)
GROUP BY field_name
