WITH uses AS (
    SELECT account_number, transaction_date,
           trim(regexp_replace(lower(account_holder), '[[:space:]]+', ' ', 'g'), ' ') AS holder,
           trim(regexp_replace(lower(shipping_address), '[[:space:]]+', ' ', 'g'), ' ') AS address,
           row_number() OVER (PARTITION BY account_number ORDER BY transaction_date, written_at, transaction_id)
               AS place
    FROM stored_transactions
    WHERE account_number IS NOT NULL AND transaction_date IS NOT NULL
      AND account_holder IS NOT NULL AND shipping_address IS NOT NULL
), runs AS (
    SELECT account_number, holder, address, min(place) AS place, min(transaction_date) AS valid_from, count(*) AS uses
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY account_number, holder, address ORDER BY place) AS run
        FROM uses
    )
    GROUP BY account_number, holder, address, run
)
SELECT account_number, row_number() OVER in_order AS version_no, holder AS account_holder, address AS shipping_address,
       valid_from, lead(valid_from) OVER in_order AS valid_to, uses AS transaction_count
FROM runs
WINDOW in_order AS (PARTITION BY account_number ORDER BY place)
