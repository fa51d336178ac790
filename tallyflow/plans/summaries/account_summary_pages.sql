WITH items AS (
    SELECT *, unnest(transaction_items) AS item, generate_subscripts(transaction_items, 1) AS item_position
    FROM ${distinct_landed_transactions}
), paged AS (
    SELECT *, (coalesce(sum(length(item.product_name) + 1) OVER earlier_baskets, 0) // 1048576)::BIGINT AS page
    FROM items
    WINDOW earlier_baskets AS (
        PARTITION BY account_number
        ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST, received_at, doc_id
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT account_number, page,
       coalesce(string_agg(
           item.product_name, ','
           ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST, received_at, doc_id, item_position
       ), '') AS products_list,
       sum(item.quantity * item.unit_price) AS total_price_spent,
       sum(item.quantity)::BIGINT AS total_quantity_bought
FROM paged
GROUP BY ALL
