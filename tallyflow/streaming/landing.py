"""Streaming ingestion of messages into landing tables. These jobs are stateless and do not shuffle their batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyflow import schemas
from tallyflow.operators import conform
from tallyflow.operators.decode import decode
from tallyflow.operators.documents import (
    PRICED_ITEM_SCHEMA,
    decode_transactions,
    explode_line_items,
    price_items,
)
from tallyflow.sinks.archive import MessageArchive
from tallyflow.sinks.tables import publish
from tallyflow.streaming.job import AppendJob, ForeachBatchJob


@dataclass
class DecodedMessages(AppendJob):
    """Appends each decodable message as a typed, nested document, without cleaning it."""

    schema = schemas.DECODED_MESSAGE
    needs_order = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode(stream).select(*self.schema.names)


@dataclass
class PricedItems(AppendJob):
    """Appends each transaction line item as a flattened, cleaned row with its price."""

    schema = schemas.struct(schemas.MESSAGE_ID, PRICED_ITEM_SCHEMA)
    needs_order = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return price_items(
            explode_line_items(decode_transactions(stream), schemas.MESSAGE_ID.names)
        )


@dataclass
class Quarantine(AppendJob):
    """Appends every message that cannot be loaded into the keyed table, with its rejection reason and raw bytes."""

    schema = conform.QUARANTINE_SCHEMA
    needs_order = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return conform.get_quarantined_messages(stream)


@dataclass
class TopicArchive(ForeachBatchJob):
    """Archives every raw message, partitioned by arrival day, for replay after broker retention expires.

    Every ``compact_every`` batches, small files are compacted in all daily partitions except the latest.
    """

    compact_every: int = 360

    needs_order = False

    def __post_init__(self):
        self.archive = MessageArchive(self.spark, f"{self.path}/messages")
        self._batches_since_compacting = 0

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.archive.append(batch_df, label)
        self._batches_since_compacting += 1
        if self._batches_since_compacting >= self.compact_every:
            self.archive.compact(sorted(self.archive.folders())[:-1])
            self._batches_since_compacting = 0

    def read(self) -> DataFrame:
        return self.archive.read()

    def write_manifest(self) -> DataFrame:
        """Compute the archive's manifest, write it alongside the archive, and return it."""
        return publish(self.archive.manifest(), f"{self.path}/manifest")
