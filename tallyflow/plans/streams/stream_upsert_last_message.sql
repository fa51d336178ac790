WITH last_messages AS (
    SELECT partition_id, log_offset FROM ${topic_transactions}
    QUALIFY row_number() OVER (
        PARTITION BY lower(transaction_id) ORDER BY received_at DESC, partition_id DESC, log_offset DESC
    ) = 1
), kept AS (
    SELECT * FROM topic_messages SEMI JOIN last_messages USING (partition_id, log_offset)
)
SELECT * FROM (WITH topic_messages AS (SELECT * FROM kept) SELECT * FROM ${stream_upsert_transactions})
