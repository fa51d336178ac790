WITH rated AS (
    SELECT *, if(currency = 'USD', 1, (
        SELECT last(usd_per_unit ORDER BY rate_date, published_at) FROM fx_rates r
        WHERE r.currency = t.currency AND rate_date <= transaction_date AND isfinite(usd_per_unit) AND usd_per_unit > 0
    )) AS rate
    FROM stored_transactions t
)
SELECT date_trunc('month', transaction_date)::DATE AS month, merchant_category,
       coalesce(sum(if(NOT isnan(amount), amount, 0) * rate), 0) AS total_usd,
       count(*) AS transaction_count, count(*) - count(rate) AS unconverted_count
FROM rated
GROUP BY ALL
