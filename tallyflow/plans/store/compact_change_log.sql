SELECT * FROM (SELECT * FROM summary_changes UNION ALL BY NAME SELECT * FROM stored_transactions)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY epoch_id DESC NULLS LAST) = 1
