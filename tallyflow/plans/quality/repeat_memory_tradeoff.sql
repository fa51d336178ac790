WITH repeats AS MATERIALIZED (
    SELECT amount,
           epoch_us(received_at - lag(received_at) OVER (PARTITION BY transaction_id ORDER BY received_at, doc_id))
               AS silence
    FROM ${cleaned_documents}
    WHERE transaction_id IS NOT NULL
    QUALIFY silence IS NOT NULL
), memories AS (
    SELECT list_min([1::BIGINT << power FOR power IN range(33) IF (1::BIGINT << power) * 60000000 >= silence])
               AS memory_minutes,
           count(*) AS document_count
    FROM repeats GROUP BY ALL
)
SELECT memory_minutes, document_count, count(silence) AS passed_count,
       passed_count / (SELECT count(*) FROM repeats) AS passed_share, coalesce(sum(amount), 0) AS passed_amount
FROM memories LEFT JOIN repeats ON silence > memory_minutes * 60000000
GROUP BY memory_minutes, document_count
