SELECT * EXCLUDE (last_arrival) REPLACE (
    lower(transaction_id) AS transaction_id,
    CASE WHEN lower(tracking_number) = try_cast(tracking_number AS UUID)::VARCHAR THEN lower(tracking_number) END
        AS tracking_number,
    try_cast(regexp_extract(estimated_delivery, '^\d{4}-\d\d-\d\d$') AS DATE) AS estimated_delivery,
    try_cast(total_quantity_bought AS INTEGER) AS total_quantity_bought
)
FROM ${summaries_with_last_arrival}
WHERE lower(transaction_id) = try_cast(transaction_id AS UUID)::VARCHAR
QUALIFY row_number() OVER (PARTITION BY lower(transaction_id) ORDER BY last_arrival DESC) = 1
