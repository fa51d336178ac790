SELECT * FROM ${stream_upsert_transactions}
