SELECT partition_id, log_offset, received_at,
       d ->> 'transaction_id' AS transaction_id,
       d ->> 'account_number' AS account_number,
       d ->> 'account_holder' AS account_holder,
       d ->> 'transaction_type' AS transaction_type,
       try_cast(regexp_replace(d -> 'amount', '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE) AS amount,
       d ->> 'currency' AS currency,
       d ->> 'transaction_date' AS transaction_date,
       d ->> 'merchant_name' AS merchant_name,
       d ->> 'merchant_category' AS merchant_category,
       d ->> 'location' AS location,
       try_cast(regexp_replace(d -> 'balance_after_transaction', '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE)
           AS balance_after_transaction,
       CASE WHEN json_type(d -> 'transaction_items') = 'ARRAY' THEN list_transform(
           json_extract(d, '$.transaction_items[*]'),
           lambda i: CASE WHEN json_type(i) = 'OBJECT' THEN {
               item_id: i ->> 'item_id',
               product_name: i ->> 'product_name',
               quantity: CASE WHEN json_type(i, 'quantity') LIKE '%BIGINT'
                              THEN try_cast(i ->> 'quantity' AS INTEGER) END,
               unit_price: try_cast(regexp_replace(i -> 'unit_price', '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE)
           } END
       ) END AS transaction_items,
       CASE WHEN json_type(s) = 'OBJECT' THEN {
           address: s ->> 'address',
           shipping_method: s ->> 'shipping_method',
           shipping_cost: try_cast(regexp_replace(s -> 'shipping_cost', '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE),
           estimated_delivery: s ->> 'estimated_delivery',
           tracking_number: s ->> 'tracking_number'
       } END AS shipping_info,
       CASE WHEN json_type(d, 'customer_feedback') = 'BOOLEAN' THEN (d ->> 'customer_feedback') = 'true' END
           AS customer_feedback,
       CASE WHEN json_type(d, 'discount_applied') = 'BOOLEAN' THEN (d ->> 'discount_applied') = 'true' END
           AS discount_applied
FROM (SELECT *, object AS d, object -> 'shipping_info' AS s FROM ${message_objects})
WHERE object IS NOT NULL
