SELECT * EXCLUDE (received_at, item_position, item_id, product_name, quantity, unit_price, total_item_price),
       coalesce(string_agg(product_name, ',' ORDER BY item_position), '') AS products_list,
       sum(total_item_price) AS total_price_spent,
       sum(quantity)::BIGINT AS total_quantity_bought
FROM ${topic_line_items}
GROUP BY ALL
