SELECT account_number,
       coalesce(string_agg(
           item.product_name, ','
           ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST, received_at, doc_id, item_position
       ), '') AS products_list,
       sum(item.quantity * item.unit_price) AS total_price_spent,
       sum(item.quantity)::BIGINT AS total_quantity_bought
FROM (
    SELECT *, generate_subscripts(transaction_items, 1) AS item_position, unnest(transaction_items) AS item
    FROM ${distinct_landed_transactions}
)
GROUP BY account_number
