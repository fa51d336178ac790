"""Streaming deduplication by transaction id with bounded state."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallyflow import schemas
from tallyflow.schemas import LANDED_DOCUMENT
from tallyflow.sinks.tables import AppendTable
from tallyflow.streaming.first_seen import first_after_inactivity
from tallyflow.streaming.job import ForeachBatchJob

_OUTPUT_SCHEMA = schemas.subset(
    LANDED_DOCUMENT, ["received_at", "transaction_id", "account_number", "amount"]
)


@dataclass
class DuplicateFilter(ForeachBatchJob):
    """Appends each document unless another with the same id, emitted or dropped, arrived at most ``silence`` earlier.

    An id that is inactive for longer expires and is treated as new. Documents without an id are always emitted.
    """

    silence: timedelta = timedelta(days=1)

    reads = "documents"

    def __post_init__(self):
        self.table = AppendTable(
            self.spark, self.path, schemas.struct(self.identity, _OUTPUT_SCHEMA)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        fallback_key = when(
            col("transaction_id").isNull(), struct(*self.identity.names)
        ).alias("own_key")
        keyed_df = stream.select(*self.table.schema.names, fallback_key)
        dedup_keys = ["transaction_id", "own_key"]
        return first_after_inactivity(
            keyed_df, dedup_keys, self.arrival_order, self.silence
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.append(batch_df, label)
