SELECT transaction_id, account_number, currency, amount, count(*) OVER history AS history_count,
       avg(amount) OVER history AS history_mean, stddev_samp(amount) OVER history AS history_stddev,
       (amount - history_mean) / history_stddev AS z_score
FROM ${dated_entries}
WHERE isfinite(amount) AND amount > 0
WINDOW history AS (
    PARTITION BY account_number, currency ORDER BY transaction_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_count >= 5 AND count(DISTINCT amount) OVER history >= 2 AND z_score > 3
