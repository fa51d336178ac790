"""The consumer's main outputs: priced summaries written to the keyed table, JSON records and CSV files."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyflow import schemas
from tallyflow.functions.items import BASKET_TOTAL_FIELDS
from tallyflow.operators import conform
from tallyflow.operators.documents import decode_transactions
from tallyflow.operators.feed import to_json_records
from tallyflow.operators.summaries import (
    MESSAGE_BASKET_SCHEMA,
    basket_columns,
    basket_totals,
    message_baskets,
    summarize_messages,
    summarize_transactions,
)
from tallyflow.schemas import BASKET_TOTALS, DETAILS, MESSAGE_ID, MESSAGE_ORDER, SUMMARY
from tallyflow.sinks.connectors import Connector
from tallyflow.sinks.csv_files import csv_writer, read_csv
from tallyflow.sinks.json_records import JsonRecordSink
from tallyflow.sinks.tables import AppendTable, KeyedTable
from tallyflow.storage import materialize
from tallyflow.streaming.job import AppendJob, ForeachBatchJob, StreamJob

# Rows are versioned by their latest message's arrival, so a lagging partition cannot overwrite them with stale data.
_VERSIONED_ROW_SCHEMA = schemas.struct(
    conform.CONFORMED_SCHEMA, schemas.subset(schemas.MESSAGE, MESSAGE_ORDER)
)
_TRANSACTION_ACCOUNT_SCHEMA = schemas.subset(
    schemas.DOCUMENT, ["transaction_id", "account_number"]
)


@dataclass
class _UpsertJob(ForeachBatchJob):
    """Base class for jobs that upsert summaries into the keyed table, one row per transaction id.

    Summaries whose id is not a valid UUID are rejected and written to a separate partition in the same commit. With a
    ``connector``, accepted rows go to that database and only rejected rows go to the Parquet table under ``path``.
    """

    connector: Connector | None = None

    def __post_init__(self):
        self.table = KeyedTable(
            self.spark,
            self.path,
            _VERSIONED_ROW_SCHEMA,
            conform.ROW_KEY,
            MESSAGE_ORDER,
            partition_by=["outcome"],
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.connector:
            batch_df = materialize(batch_df)
            self.connector.write(conform.accepted(batch_df))
            batch_df = batch_df.filter(batch_df["outcome"] == conform.REJECTED)
        self.table.upsert(batch_df, label)

    def read(self) -> DataFrame:
        return conform.accepted(self.table.read())

    def rejects(self) -> DataFrame:
        """Return the rejected summaries."""
        return conform.get_rejected_rows(self.table.read())


@dataclass
class TransactionTable(_UpsertJob):
    """Maintains one priced summary per transaction id, aggregating messages that match on all non-item fields.

    The state tracks the latest message per id, so stale rows are never written, even to an external database.
    """

    needs_order = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return conform.build_table_rows(
            message_baskets(decode_transactions(stream), *MESSAGE_ORDER)
        )


@dataclass
class BasketTable(ForeachBatchJob):
    """Produces the same rows as ``TransactionTable`` without streaming state, at the cost of more expensive reads.

    Each batch only appends per-message baskets. They are aggregated on read, no matter how far apart they arrived.
    """

    needs_order = False

    def __post_init__(self):
        self.table = AppendTable(self.spark, self.path, MESSAGE_BASKET_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return message_baskets(decode_transactions(stream), *MESSAGE_ORDER)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.append(batch_df, label)

    def read(self) -> DataFrame:
        return conform.accepted(conform.build_table_rows(self.table.read()))

    def rejects(self) -> DataFrame:
        """Return the summaries whose id is not a valid UUID."""
        return conform.get_rejected_rows(conform.build_table_rows(self.table.read()))


@dataclass
class LastMessageTable(_UpsertJob):
    """Populates the keyed table from only the latest message per id, so it needs no streaming state.

    Use this when producers send each transaction as a single message. Redeliveries are idempotent.
    """

    @property
    def needs_order(self) -> bool:
        """Whether input must be ordered: a database is last-write-wins, while the Parquet table compares versions."""
        return self.connector is not None

    def transform(self, stream: DataFrame) -> DataFrame:
        return summarize_messages(decode_transactions(stream), MESSAGE_ORDER)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        super().apply(conform.conform_latest_per_key(batch_df), label)


@dataclass
class SummaryRecords(ForeachBatchJob):
    """Publishes every new or updated summary as a JSON record, to the file sink or through a ``connector``.

    The file sink is exactly-once. A broker may receive a replayed batch again, but each record is
    a complete summary, so duplicates do not affect consumers that keep the latest record.
    """

    interval: timedelta = timedelta(seconds=15)
    connector: Connector | None = None

    needs_order = False

    def __post_init__(self):
        self.folder = JsonRecordSink(self.spark, self.path)

    def transform(self, stream: DataFrame) -> DataFrame:
        return to_json_records(
            summarize_transactions(decode_transactions(stream)).drop(*MESSAGE_ORDER)
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self.connector:
            self.connector.write(batch_df)
        else:
            self.folder.publish(batch_df, label)

    def read(self) -> DataFrame:
        return self.folder.latest(SUMMARY, DETAILS.names)


@dataclass
class SummaryCsv(StreamJob):
    """Appends one CSV record per message, without deduplication. Stateless."""

    interval: timedelta = timedelta(seconds=15)

    needs_order = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return summarize_messages(decode_transactions(stream), MESSAGE_ID.names)

    def read(self) -> DataFrame:
        return read_csv(self.spark, self.path, schemas.struct(MESSAGE_ID, SUMMARY))

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return csv_writer(df, self.path)


@dataclass
class MessageTotals(AppendJob):
    """Appends each message's product list and item totals, identified by partition and offset. Stateless."""

    schema = schemas.struct(MESSAGE_ID, _TRANSACTION_ACCOUNT_SCHEMA, BASKET_TOTALS)
    needs_order = False

    def transform(self, stream: DataFrame) -> DataFrame:
        id_cols = [*MESSAGE_ID.names, *_TRANSACTION_ACCOUNT_SCHEMA.names]
        decoded_df = decode_transactions(
            stream, [*_TRANSACTION_ACCOUNT_SCHEMA.names, *BASKET_TOTAL_FIELDS]
        )
        return decoded_df.select(*id_cols, *basket_columns()).select(
            *id_cols, *basket_totals()
        )
