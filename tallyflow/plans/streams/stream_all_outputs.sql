SELECT 'table' AS output_name, count(*) AS row_count,
       sum(total_price_spent) AS total_price_spent, sum(total_quantity_bought)::BIGINT AS total_quantity_bought
FROM ${stream_upsert_transactions}
UNION ALL
SELECT 'json', count(*), sum(total_price_spent), sum(total_quantity_bought)::BIGINT FROM ${stream_summaries_to_json}
UNION ALL
SELECT 'csv', count(*), sum(total_price_spent), sum(total_quantity_bought)::BIGINT FROM ${stream_summaries_to_csv}
UNION ALL
SELECT 'quarantine', count(*), NULL, NULL FROM ${quarantine_bad_messages}
