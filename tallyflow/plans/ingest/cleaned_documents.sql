-- All landed documents with their amount and date cleaned.
SELECT * REPLACE (
    if(NOT isnan(amount), amount, 0) AS amount,
    try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS transaction_date
)
FROM transaction_docs
