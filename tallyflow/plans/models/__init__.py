"""Models trained on historical transactions. Scored rows are excluded from training to prevent data leakage."""
