WITH first_deliveries AS (
    SELECT * FROM topic_messages
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY received_at, partition_id, log_offset) = 1
), incoming AS (
    WITH topic_messages AS (SELECT * FROM first_deliveries)
    SELECT * FROM ${stream_upsert_transactions}
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM stored_transactions), 'updated', 'inserted') AS merge_action
FROM incoming
UNION ALL BY NAME
SELECT * EXCLUDE (written_at), 'kept' AS merge_action
FROM stored_transactions ANTI JOIN incoming USING (transaction_id)
