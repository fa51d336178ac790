SELECT account_number, received_at AS last_seen_at,
       lead(received_at) OVER (PARTITION BY account_number ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT account_number, received_at FROM transaction_docs WHERE account_number IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM transaction_docs)) > received_at + INTERVAL 336 HOURS
