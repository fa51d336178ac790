WITH both_sides AS (
    SELECT partition_id, log_offset, transaction_id, account_number, amount,
           CASE WHEN isfinite(amount) AND amount > 0 THEN ln(amount) END AS log_amount,
           nullif(trim(regexp_replace(lower(location), '[[:space:]]+', ' ', 'g'), ' '), '') AS town,
           nullif(trim(regexp_replace(lower(merchant_name), '[[:space:]]+', ' ', 'g'), ' '), '') AS merchant,
           nullif(trim(regexp_replace(lower(currency), '[[:space:]]+', ' ', 'g'), ' '), '') AS money
    FROM (
        SELECT * FROM ${distinct_topic_transactions}
        UNION ALL BY NAME
        SELECT account_number, amount, location, merchant_name, currency
        FROM stored_transactions WHERE account_number IS NOT NULL
    )
), accounts AS (
    SELECT account_number, count(*) AS transactions, count(log_amount) / (count(log_amount) + 5) AS weight,
           avg(log_amount) AS mean, var_pop(log_amount) AS variance,
           list(DISTINCT town) AS towns, ln(1 + count(town) / nullif(count(DISTINCT town), 0)) AS new_town,
           list(DISTINCT merchant) AS merchants,
           ln(1 + count(merchant) / nullif(count(DISTINCT merchant), 0)) AS new_merchant,
           list(DISTINCT money) AS moneys, ln(1 + count(money) / nullif(count(DISTINCT money), 0)) AS new_money
    FROM both_sides WHERE log_offset IS NULL GROUP BY account_number
), everyone AS (
    SELECT avg(log_amount) AS usual_mean, var_pop(log_amount) AS usual_variance FROM both_sides WHERE log_offset IS NULL
), surprises AS (
    SELECT partition_id, log_offset, transaction_id, account_number, amount, coalesce(transactions, 0) AS history_count,
           coalesce(
               pow(greatest(log_amount - coalesce(weight * mean + (1 - weight) * usual_mean, usual_mean), 0), 2)
               / nullif(2 * coalesce(weight * variance + (1 - weight) * usual_variance, usual_variance), 0),
               0
           ) AS amount_surprise,
           coalesce(CASE WHEN NOT list_contains(towns, town) THEN new_town END, 0) AS town_surprise,
           coalesce(CASE WHEN NOT list_contains(merchants, merchant) THEN new_merchant END, 0) AS merchant_surprise,
           coalesce(CASE WHEN NOT list_contains(moneys, money) THEN new_money END, 0) AS currency_surprise
    FROM both_sides LEFT JOIN accounts USING (account_number), everyone
    WHERE log_offset IS NOT NULL
)
SELECT *, amount_surprise + town_surprise + merchant_surprise + currency_surprise AS anomaly_score,
       CASE nullif(greatest(amount_surprise, town_surprise, merchant_surprise, currency_surprise), 0)
           WHEN town_surprise THEN 'town'
           WHEN merchant_surprise THEN 'merchant'
           WHEN currency_surprise THEN 'currency'
           WHEN amount_surprise THEN 'amount'
       END AS main_reason
FROM surprises
