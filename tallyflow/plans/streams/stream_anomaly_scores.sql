SELECT * FROM ${transaction_anomaly_scores}
