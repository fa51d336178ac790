WITH topic AS (
    SELECT lower(transaction_id) AS id, * FROM ${topic_transactions}
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, partition_id DESC, log_offset DESC) = 1
), store AS (
    SELECT transaction_id AS id, * REPLACE (if(NOT isnan(amount), amount, 0) AS amount) FROM stored_transactions
)
SELECT coalesce(t.id, s.id) AS transaction_id,
       CASE WHEN t.id = s.id THEN nullif(concat_ws(',',
           CASE WHEN t.account_number IS DISTINCT FROM s.account_number THEN 'account_number' END,
           CASE WHEN t.amount IS DISTINCT FROM s.amount THEN 'amount' END,
           CASE WHEN t.currency IS DISTINCT FROM s.currency THEN 'currency' END,
           CASE WHEN t.merchant_category IS DISTINCT FROM s.merchant_category THEN 'merchant_category' END,
           CASE WHEN t.transaction_date IS DISTINCT FROM s.transaction_date THEN 'transaction_date' END
       ), '') END AS differing_columns,
       CASE WHEN s.id IS NULL THEN 'only_in_topic'
            WHEN t.id IS NULL THEN 'only_in_store'
            WHEN differing_columns IS NULL THEN 'same'
            ELSE 'different'
       END AS status,
       t.amount AS topic_amount, s.amount AS stored_amount
FROM topic t FULL JOIN store s ON t.id = s.id
