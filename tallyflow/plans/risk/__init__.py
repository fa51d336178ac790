"""Risk reports that flag transactions and accounts for review."""
