SELECT account_number,
       coalesce(string_agg(product_name, ',' ORDER BY received_at, partition_id, log_offset, item_position), '')
           AS products_list,
       sum(total_item_price) AS total_price_spent, sum(quantity)::BIGINT AS total_quantity_bought
FROM ${topic_line_items}
GROUP BY account_number
