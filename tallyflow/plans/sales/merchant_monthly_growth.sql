WITH takings AS (
    SELECT trim(regexp_replace(lower(merchant_name), '[[:space:]]+', ' ', 'g'), ' ') AS merchant, currency,
           date_trunc('month', transaction_date)::DATE AS month,
           sum(amount) AS total_amount, count(*) AS transaction_count
    FROM stored_transactions
    WHERE merchant_name IS NOT NULL AND transaction_date IS NOT NULL AND isfinite(amount) AND amount > 0
    GROUP BY ALL
)
SELECT t.*, t.total_amount / sum(t.total_amount) OVER (PARTITION BY t.currency, t.month) AS market_share,
       t.total_amount / b.total_amount AS growth_factor
FROM takings t LEFT JOIN takings b
  ON b.merchant = t.merchant AND b.currency IS NOT DISTINCT FROM t.currency AND b.month + INTERVAL 1 MONTH = t.month
