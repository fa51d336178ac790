"""Input tables. Each is a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyflow import schemas

TABLE_SCHEMAS = {
    "topic_messages": schemas.TOPIC_RECORD,
    "consumer_offsets": schemas.SAVED_OFFSET,
    "transaction_docs": schemas.LANDED_DOCUMENT,
    "stored_transactions": schemas.STORED,
    "summary_changes": schemas.CHANGE,
    "outbox_transactions": schemas.OUTBOX_TRANSACTION,
    "outbox_items": schemas.OUTBOX_ITEM,
    "outbox_shipments": schemas.OUTBOX_SHIPMENT,
    "fx_rates": schemas.FX_RATE,
    "fraud_reports": schemas.FRAUD_REPORT,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic messages, selecting the columns needed by jobs that decode them."""
    return read_table(spark, data_dir, "topic_messages").select(*schemas.MESSAGE.names)
