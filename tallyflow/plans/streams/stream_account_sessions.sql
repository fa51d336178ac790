WITH pauses AS (
    SELECT *, received_at - lag(received_at) OVER (PARTITION BY account_number ORDER BY received_at) AS pause
    FROM transaction_docs
    WHERE account_number IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY account_number ORDER BY received_at)
               AS session_no
    FROM pauses
)
SELECT account_number, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS document_count,
       count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT merchant_name) AS merchant_count
FROM numbered
GROUP BY account_number, session_no
