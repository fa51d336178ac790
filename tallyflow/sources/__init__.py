"""Data sources: Parquet tables, Kafka, watched directories and replayed archives."""
