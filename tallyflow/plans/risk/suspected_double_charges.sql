SELECT transaction_id,
       first_value(transaction_id) OVER (same_charge ORDER BY written_at, transaction_id) AS original_transaction_id,
       account_number, merchant_name, transaction_date, amount, count(*) OVER same_charge AS group_size
FROM stored_transactions
WHERE isfinite(amount) AND amount > 0
  AND account_number IS NOT NULL AND merchant_name IS NOT NULL AND transaction_date IS NOT NULL
WINDOW same_charge AS (
    PARTITION BY account_number, trim(regexp_replace(lower(merchant_name), '[[:space:]]+', ' ', 'g'), ' '),
                 transaction_date, amount, currency, transaction_type
)
QUALIFY transaction_id <> original_transaction_id
