WITH lagged AS MATERIALIZED ${lagged_documents}, delays AS (
    SELECT lag_days AS delay_days, count(*) AS document_count FROM lagged GROUP BY ALL
)
SELECT delay_days, document_count, count(lag_days) AS lost_count,
       lost_count / (SELECT count(*) FROM lagged) AS lost_share, coalesce(sum(amount), 0) AS lost_amount
FROM delays LEFT JOIN lagged ON lag_days > delay_days
GROUP BY delay_days, document_count
