WITH charges AS (
    SELECT lower(transaction_id) AS id, merchant_name, currency, if(isfinite(amount), amount, 0) AS amount
    FROM ${decode_messages}
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, partition_id DESC, log_offset DESC) = 1
), verdicts AS (
    SELECT lower(transaction_id) AS id, verdict
    FROM fraud_reports
    WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT merchant_name, currency, count(*) AS transaction_count, count(*) FILTER (verdict = 'fraud') AS fraud_count,
       fraud_count / transaction_count AS fraud_rate, round(sum(if(verdict = 'fraud', amount, 0)), 2) AS fraud_amount
FROM charges LEFT JOIN verdicts USING (id)
GROUP BY merchant_name, currency
