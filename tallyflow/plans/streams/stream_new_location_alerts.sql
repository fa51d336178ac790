WITH known AS (
    SELECT DISTINCT account_number, trim(lower(location), ' ') AS town FROM stored_transactions WHERE town <> ''
), sightings AS (
    SELECT account_number, trim(lower(location), ' ') AS town, transaction_id, received_at
    FROM ${decode_messages}
    WHERE town <> ''
    QUALIFY row_number() OVER (PARTITION BY account_number, town ORDER BY received_at, partition_id, log_offset) = 1
)
SELECT *
FROM sightings
ANTI JOIN known USING (account_number, town)
JOIN (SELECT account_number, count(*) AS known_town_count FROM known GROUP BY ALL) USING (account_number)
