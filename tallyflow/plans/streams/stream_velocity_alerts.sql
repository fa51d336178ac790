SELECT account_number, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT location) AS location_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, received_at) - unnest([INTERVAL 0 MINUTES, INTERVAL 5 MINUTES])
               AS window_start
    FROM transaction_docs
    WHERE account_number IS NOT NULL AND transaction_id IS NOT NULL
)
GROUP BY account_number, window_start
HAVING transaction_count >= 4
