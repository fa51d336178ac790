-- One summary per distinct set of details, with the arrival of its last message.
SELECT transaction_id, account_number, account_holder, transaction_type, amount, currency, transaction_date,
       merchant_name, merchant_category, location, balance_after_transaction, shipping_address, shipping_method,
       shipping_cost, estimated_delivery, tracking_number, customer_feedback, discount_applied,
       coalesce(string_agg(product_name, ',' ORDER BY received_at, partition_id, log_offset, item_position), '')
           AS products_list,
       sum(total_item_price) AS total_price_spent,
       sum(quantity)::BIGINT AS total_quantity_bought,
       max(struct_pack(received_at, partition_id, log_offset)) AS last_arrival
FROM ${topic_line_items}
GROUP BY ALL
