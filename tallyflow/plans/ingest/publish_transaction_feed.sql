WITH items AS (
    SELECT transaction_id, list(struct_pack(item_id, product_name, quantity, unit_price) ORDER BY line_no) AS items
    FROM (SELECT DISTINCT * FROM outbox_items)
    GROUP BY transaction_id
), shipments AS (
    SELECT DISTINCT transaction_id,
           struct_pack(address, shipping_method, shipping_cost,
                       estimated_delivery := estimated_delivery::VARCHAR,
                       tracking_number := tracking_number) AS shipping_info
    FROM outbox_shipments
)
SELECT t.* REPLACE (account_number::VARCHAR AS account_number, transaction_date::VARCHAR AS transaction_date),
       coalesce(items.items, []) AS transaction_items, shipping_info
FROM outbox_transactions t LEFT JOIN items USING (transaction_id) LEFT JOIN shipments USING (transaction_id)
