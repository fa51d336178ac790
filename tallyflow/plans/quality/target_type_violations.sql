WITH documents AS (
    SELECT doc_id, transaction_id, transaction_date, shipping_info.tracking_number, shipping_info.estimated_delivery,
           list_sum(list_transform(transaction_items, lambda item: item.quantity)) AS quantity
    FROM transaction_docs
)
SELECT doc_id, 'transaction_id' AS column_name, transaction_id AS raw_value, 'row_rejected' AS outcome FROM documents
WHERE (lower(transaction_id) = try_cast(transaction_id AS UUID)::VARCHAR) IS NOT TRUE
UNION ALL
SELECT doc_id, 'tracking_number', tracking_number, 'stored_as_null' FROM documents
WHERE lower(tracking_number) IS DISTINCT FROM try_cast(tracking_number AS UUID)::VARCHAR
UNION ALL
SELECT doc_id, name, text, 'stored_as_null'
FROM documents UNPIVOT (text FOR name IN (transaction_date, estimated_delivery))
WHERE try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
UNION ALL
SELECT doc_id, 'total_quantity_bought', quantity::VARCHAR, 'stored_as_null' FROM documents
WHERE quantity NOT BETWEEN -2147483648 AND 2147483647
