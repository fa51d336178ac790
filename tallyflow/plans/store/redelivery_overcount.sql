WITH kept AS (
    SELECT account_number, total_price_spent AS price, total_quantity_bought AS quantity,
           row_number() OVER (PARTITION BY value) > 1 AS again
    FROM ${message_summary} JOIN topic_messages USING (partition_id, log_offset)
)
SELECT account_number, count(*) AS message_count, count(*) FILTER (again) AS redelivery_count,
       coalesce(sum(price), 0) AS counted_price,
       coalesce(sum(price) FILTER (again), 0) AS excess_price,
       coalesce(sum(quantity) FILTER (again), 0)::BIGINT AS excess_quantity
FROM kept
GROUP BY account_number
HAVING bool_or(again)
