"""Reorders a streaming source by arrival time for outputs that require ordered input.

A broker only guarantees ordering within a partition, so rows are buffered until every active partition has
advanced ``max_disorder`` past them, and are then emitted in order. This waits for a backlogged partition
regardless of its lag. Rows that still arrive too late to be emitted in order are written to a late-rows table.
"""

import logging
from dataclasses import KW_ONLY, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from tallyflow import schemas
from tallyflow.sinks.tables import AppendTable, SnapshotTable
from tallyflow.sources.segments import SegmentFolder, get_batch_row_limit
from tallyflow.sources.streams import RECORD_TYPES
from tallyflow.storage import materialize
from tallyflow.streaming.job import ForeachBatchJob

logger = logging.getLogger(__name__)

_FLUSHED_SUFFIX = "-flushed"


@dataclass
class Sequencer(ForeachBatchJob):
    """Writes late rows to ``table`` and the rest to ``passed_on``. The watermark is the last emitted row's sort key."""

    _: KW_ONLY
    max_disorder: timedelta
    max_batch_rows: int | None = None

    def __post_init__(self):
        schema, self._order = RECORD_TYPES[self.records]
        row_limit = get_batch_row_limit(self.spark, self.max_batch_rows)
        self.table = AppendTable(self.spark, f"{self.path}/late", schema)
        self.passed_on = SegmentFolder(
            self.spark, f"{self.path}/in_order", schema, self._order, row_limit
        )
        self._held = self.carried(AppendTable, "held", schema)
        self._mark = self.carried(
            SnapshotTable, "mark", schemas.subset(schema, self._order)
        )

    def prepare(self) -> None:
        self._pass_on()

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(batch_df)
        is_on_time = self._is_after(self._mark.read(before=label))
        if late_count := incoming_df.filter(~is_on_time).count():
            logger.warning(
                "%d rows came too late for outputs that need order; see %s.",
                late_count,
                self.table.path,
            )
            self.table.append(incoming_df.filter(~is_on_time), label)
        self._held.append(
            incoming_df.filter(is_on_time),
            label,
            keep=lambda buffered_df: buffered_df.filter(is_on_time),
        )

        by_partition = incoming_df.filter(is_on_time).groupBy(
            *{"partition_id"}.intersection(incoming_df.columns)
        )
        slowest_partition_time = (
            by_partition.agg(F.max("received_at").alias("reached"))
            .agg(F.min("reached"))
            .scalar()
        )
        self._advance(
            col("received_at") <= slowest_partition_time - self.max_disorder, label
        )

    def flush(self) -> None:
        """Emit all buffered rows. Call this once the source has been fully consumed."""
        if label := self._mark.latest_label():
            self._advance(
                lit(True), label.removesuffix(_FLUSHED_SUFFIX) + _FLUSHED_SUFFIX
            )

    def _advance(self, is_ready: Column, label: str) -> None:
        watermark_df = self._mark.read(before=label)
        ready_df = (
            self._held.read()
            .filter(self._is_after(watermark_df) & is_ready)
            .select(*self._order)
        )
        self._mark.replace(
            ready_df.union(watermark_df).orderBy(*map(desc, self._order)).limit(1),
            label,
        )
        self._pass_on()

    def _pass_on(self) -> None:
        """Emit the rows between the previous and current watermarks. Idempotent, so it is safe to retry on startup."""
        if label := self._mark.latest_label():
            should_emit = self._is_after(
                self._mark.read(before=label)
            ) & ~self._is_after(self._mark.read())
            self.passed_on.append(self._held.read().filter(should_emit), label)

    def _is_after(self, watermark_df: DataFrame) -> Column:
        """Return a predicate for rows after the watermark. The redundant time bound enables Parquet file skipping."""
        if (row := watermark_df.first()) is None:
            return lit(True)
        sort_key = [
            lit(str(row[field.name])).cast(field.dataType).alias(field.name)
            for field in watermark_df.schema
        ]
        return (col("received_at") >= sort_key[0]) & (
            struct(*self._order) > struct(*sort_key)
        )
