-- The topic's documents that have a type and items, cleaned and with their shipping fields as columns.
SELECT * EXCLUDE (shipping_info) REPLACE (
           if(NOT isnan(amount), amount, 0) AS amount,
           if(NOT isnan(balance_after_transaction), balance_after_transaction, 0) AS balance_after_transaction,
           try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS transaction_date
       ),
       shipping_info.address AS shipping_address, shipping_info.shipping_method, shipping_info.shipping_cost,
       shipping_info.estimated_delivery, shipping_info.tracking_number
FROM ${decode_messages}
WHERE transaction_type IS NOT NULL AND len(transaction_items) > 0
