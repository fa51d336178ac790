SELECT * FROM ${message_summary}
