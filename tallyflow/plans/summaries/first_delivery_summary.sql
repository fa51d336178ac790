SELECT * FROM ${message_summary} SEMI JOIN ${distinct_topic_transactions} USING (partition_id, log_offset)
