WITH entries AS ${dated_entries}, months AS (
    SELECT account_number, currency, month,
           sum(if(transaction_type = 'deposit', amount, 0)) AS deposits,
           sum(if(transaction_type = 'withdrawal', amount, 0)) AS withdrawals,
           sum(if(transaction_type = 'transfer', amount, 0)) AS transfers,
           sum(if(transaction_type IN ('deposit', 'withdrawal', 'transfer'), 0, amount)) AS other_amount,
           count(*) AS transaction_count
    FROM entries
    GROUP BY ALL
)
SELECT *, (
    SELECT last(balance_after_transaction ORDER BY transaction_date, written_at, transaction_id)
    FROM entries e
    WHERE e.account_number = m.account_number AND e.currency IS NOT DISTINCT FROM m.currency
      AND e.month <= m.month AND isfinite(balance_after_transaction)
) AS closing_balance
FROM months m
