WITH expectations AS (
    SELECT *, try_cast(total_price_spent AS DECIMAL(30, 2))
              + coalesce(try_cast(shipping_cost AS DECIMAL(30, 2)), 0) AS expected
    FROM stored_transactions
)
SELECT transaction_id, merchant_name, currency, amount, expected::DOUBLE AS expected_amount,
       (try_cast(amount AS DECIMAL(30, 2)) - expected)::DOUBLE AS gap,
       if(gap > 0, 'overcharged', 'undercharged') AS finding
FROM expectations
WHERE gap > 0 OR (gap < 0 AND discount_applied IS NOT TRUE)
