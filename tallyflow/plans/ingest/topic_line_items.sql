-- One priced row per item of the topic's transactions.
SELECT * EXCLUDE (transaction_items, item), item.*, item.quantity * item.unit_price AS total_item_price
FROM (
    SELECT *, (generate_subscripts(transaction_items, 1) - 1)::INTEGER AS item_position,
           unnest(transaction_items) AS item
    FROM ${topic_transactions}
)
