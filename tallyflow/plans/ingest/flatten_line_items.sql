SELECT * EXCLUDE (received_at, transaction_items, shipping_info, item), item.*,
       shipping_info.address AS shipping_address, shipping_info.* EXCLUDE (address)
FROM (
    SELECT *, (generate_subscripts(transaction_items, 1) - 1)::INTEGER AS item_position,
           unnest(transaction_items) AS item
    FROM transaction_docs
    UNION ALL
    SELECT *, NULL, NULL FROM transaction_docs WHERE coalesce(len(transaction_items), 0) = 0
)
