WITH baskets AS (
    SELECT transaction_id,
           coalesce(string_agg(product_name, ',' ORDER BY line_no), '') AS products_list,
           sum(quantity * unit_price) AS total_price_spent,
           try_cast(sum(quantity) AS INTEGER) AS total_quantity_bought
    FROM (SELECT DISTINCT * FROM outbox_items)
    GROUP BY transaction_id
)
SELECT t.* REPLACE (
           lower(t.transaction_id) AS transaction_id,
           account_number::VARCHAR AS account_number,
           if(NOT isnan(amount), amount, 0) AS amount,
           if(NOT isnan(balance_after_transaction), balance_after_transaction, 0) AS balance_after_transaction
       ),
       address AS shipping_address, shipping_method, shipping_cost, estimated_delivery,
       CASE WHEN lower(tracking_number) = try_cast(tracking_number AS UUID)::VARCHAR THEN lower(tracking_number) END
           AS tracking_number,
       products_list, total_price_spent, total_quantity_bought
FROM outbox_transactions t
JOIN baskets USING (transaction_id)
LEFT JOIN (SELECT DISTINCT * FROM outbox_shipments) USING (transaction_id)
WHERE transaction_type IS NOT NULL AND lower(t.transaction_id) = try_cast(t.transaction_id AS UUID)::VARCHAR
