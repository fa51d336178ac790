SELECT * FROM ${transaction_summary}
