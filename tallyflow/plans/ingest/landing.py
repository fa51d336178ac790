"""Build validated, structured tables for downstream jobs from raw messages and landed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tallyflow import schemas
from tallyflow.operators.conform import (
    QUARANTINE_SCHEMA,
    get_quarantined_messages,
    validate_messages,
)
from tallyflow.operators.decode import decode
from tallyflow.operators.dedup import first_per_key
from tallyflow.operators.documents import (
    clean_documents,
    decode_transactions,
    explode_line_items,
    price_items,
)
from tallyflow.operators.repair import repair_messages
from tallyflow.sinks.tables import SnapshotTable, publish
from tallyflow.sources.tables import read_messages, read_table
from tallyflow.storage import new_folder


def decode_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the topic's parseable messages to a table of typed, nested documents without cleaning them."""
    return publish(
        decode(read_messages(spark, data_dir)),
        output_dir or new_folder(spark, "documents"),
    )


class ValidatedMessageTables:
    """The table of accepted documents and the quarantine table.

    They are stored as two partitions written in a single pass and commit, so each message is decoded once and is
    always in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.struct(
            schemas.DECODED_MESSAGE, QUARANTINE_SCHEMA, table=schemas.STRING
        )
        self._tables = SnapshotTable(spark, path, schema, partition_by=["table"])

    def write(self, messages: DataFrame) -> None:
        is_invalid = col("reason").isNotNull()
        routing_cols = {
            "table": when(is_invalid, "quarantine").otherwise("accepted"),
            "value": when(is_invalid, col("value")),
        }
        self._tables.replace(validate_messages(messages).withColumns(routing_cols))

    def accepted(self) -> DataFrame:
        return (
            self._tables.read()
            .filter(col("table") == "accepted")
            .select(*schemas.DECODED_MESSAGE.names)
        )

    def quarantine(self) -> DataFrame:
        return (
            self._tables.read()
            .filter(col("table") == "quarantine")
            .select(*QUARANTINE_SCHEMA.names)
        )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted documents, and quarantine and return the messages that cannot be loaded into the keyed table.

    Each quarantined row keeps its original bytes for replay and the first applicable reason: empty, malformed,
    no_items, no_type, no_id or bad_id.
    """
    tables = ValidatedMessageTables(spark, output_dir or new_folder(spark, "screened"))
    tables.write(read_messages(spark, data_dir))
    return tables.quarantine()


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair recoverable quarantined messages and return them as documents ready to republish.

    Handles documents wrapped in an array, misspelled id or type field names, and non-canonical UUID formats.
    """
    return repair_messages(get_quarantined_messages(read_messages(spark, data_dir)))


def flatten_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed documents into one flat, uncleaned row per item, keeping one row for documents without items."""
    return explode_line_items(
        read_table(spark, data_dir, "transaction_docs"), ["doc_id"], keep_empty=True
    )


def clean_priced_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of cleaned, priced line items from the topic's transactions."""
    transactions = decode_transactions(read_messages(spark, data_dir))
    items = price_items(explode_line_items(transactions, schemas.MESSAGE_ID.names))
    return publish(items, output_dir or new_folder(spark, "line_items"))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed documents by merchant, date, amount and transaction id; keep the first and add copy_count."""
    cleaned = clean_documents(read_table(spark, data_dir, "transaction_docs")).select(
        "doc_id",
        "received_at",
        *schemas.DEDUP_KEY,
        "account_number",
        "transaction_type",
        "merchant_category"
    )
    return first_per_key(
        cleaned, schemas.DEDUP_KEY, schemas.DOCUMENT_ORDER, copy_count=count("*")
    )
