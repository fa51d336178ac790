WITH RECURSIVE uses AS (
    SELECT DISTINCT account_number,
           trim(regexp_replace(lower(shipping_address), '[[:space:]]+', ' ', 'g'), ' ') AS address
    FROM stored_transactions
    WHERE account_number IS NOT NULL
), links AS (
    SELECT DISTINCT a.account_number AS one, b.account_number AS another
    FROM uses a JOIN uses b ON a.address = b.address AND a.address <> ''
), reach AS (
    SELECT account_number, account_number AS reached FROM uses
    UNION
    SELECT account_number, another FROM reach JOIN links ON one = reached
)
SELECT account_number, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
