SELECT DISTINCT account_number, currency, transaction_date,
       round(sum(amount) OVER (PARTITION BY account_number, currency, transaction_date), 2) AS day_amount,
       round(sum(amount) OVER week, 2) AS amount_7d, round(sum(amount) OVER thirty, 2) AS amount_30d,
       count(*) OVER week AS count_7d, count(*) OVER thirty AS count_30d
FROM ${dated_entries}
WINDOW week AS (PARTITION BY account_number, currency ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING),
       thirty AS (PARTITION BY account_number, currency ORDER BY transaction_date RANGE INTERVAL 29 DAYS PRECEDING)
