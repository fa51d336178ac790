WITH closings AS (
    SELECT account_number, currency, transaction_date,
           last(balance_after_transaction ORDER BY written_at, transaction_id) AS balance
    FROM ${dated_entries}
    WHERE isfinite(balance_after_transaction)
    GROUP BY ALL
), days AS (
    SELECT account_number, currency,
           unnest(generate_series(first_date, (SELECT max(transaction_date) FROM closings), INTERVAL 1 DAY))::DATE
               AS day
    FROM (SELECT account_number, currency, min(transaction_date) AS first_date FROM closings GROUP BY ALL)
)
SELECT d.account_number, d.currency, date_trunc('month', day)::DATE AS month,
       count(*)::INTEGER AS day_count, avg(balance) AS average_balance, min(balance) AS lowest_balance
FROM days d ASOF JOIN closings c
  ON d.account_number = c.account_number AND d.currency IS NOT DISTINCT FROM c.currency AND day >= transaction_date
GROUP BY ALL
