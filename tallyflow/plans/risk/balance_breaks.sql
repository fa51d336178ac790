WITH entries AS (
    SELECT *, lag(transaction_id) OVER in_order AS previous_transaction_id,
           lag(balance_after_transaction) OVER in_order AS previous_balance
    FROM stored_transactions
    WHERE account_number IS NOT NULL AND transaction_date IS NOT NULL
      AND isfinite(amount) AND isfinite(balance_after_transaction)
    WINDOW in_order AS (PARTITION BY account_number, currency ORDER BY transaction_date, written_at, transaction_id)
), expectations AS (
    SELECT *, previous_balance::DECIMAL(30, 2)
              + if(transaction_type = 'deposit', amount, -amount)::DECIMAL(30, 2) AS expected
    FROM entries
)
SELECT transaction_id, account_number, currency, previous_transaction_id, previous_balance,
       expected::DOUBLE AS expected_balance, balance_after_transaction,
       (balance_after_transaction::DECIMAL(30, 2) - expected)::DOUBLE AS difference
FROM expectations
WHERE difference <> 0
