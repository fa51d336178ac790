-- The document's fields, each with a pattern for the JSON text of the values that it takes.
SELECT found_in, unnest(names) AS field_name, accepts
FROM (VALUES
    ('document', ['transaction_id', 'account_number', 'account_holder', 'transaction_type', 'currency',
                  'transaction_date', 'merchant_name', 'merchant_category', 'location'], '.*'),
    ('document', ['amount', 'balance_after_transaction'], '-?\d.*|"?(NaN|-?Infinity)"?'),
    ('document', ['customer_feedback', 'discount_applied'], 'true|false'),
    ('document', ['transaction_items'], '\[.*'),
    ('document', ['shipping_info'], '\{.*'),
    ('shipping_info', ['address', 'shipping_method', 'estimated_delivery', 'tracking_number'], '.*'),
    ('shipping_info', ['shipping_cost'], '-?\d.*|"?(NaN|-?Infinity)"?'),
    ('transaction_items', ['item_id', 'product_name'], '.*'),
    ('transaction_items', ['quantity'], '-?\d+'),
    ('transaction_items', ['unit_price'], '-?\d.*|"?(NaN|-?Infinity)"?')
) fields (found_in, names, accepts)
