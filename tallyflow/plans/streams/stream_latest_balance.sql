SELECT account_number, currency, balance_after_transaction AS balance,
       transaction_id, day AS transaction_date, received_at
FROM (SELECT *, try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day FROM ${decode_messages})
WHERE account_number IS NOT NULL AND isfinite(balance_after_transaction) AND day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_number, currency ORDER BY day DESC, received_at DESC, partition_id DESC, log_offset DESC
) = 1
