WITH days AS (
    SELECT DISTINCT account_number, merchant_name, currency, amount, transaction_date
    FROM ${dated_entries}
    WHERE transaction_type IN ('withdrawal', 'transfer')
      AND isfinite(amount) AND amount > 0 AND merchant_name IS NOT NULL
), steps AS (
    SELECT *, transaction_date - lag(transaction_date) OVER in_order AS step FROM days
    WINDOW in_order AS (PARTITION BY account_number, merchant_name, currency, amount ORDER BY transaction_date)
), numbered AS (
    SELECT *, sum(if(step BETWEEN 28 AND 32, 0, 1)) OVER so_far AS series FROM steps
    WINDOW so_far AS (PARTITION BY account_number, merchant_name, currency, amount ORDER BY transaction_date)
)
SELECT account_number, merchant_name, currency, amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS payment_count
FROM numbered
GROUP BY account_number, merchant_name, currency, amount, series
HAVING count(*) >= 3
