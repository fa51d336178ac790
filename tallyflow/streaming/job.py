"""Base classes for streaming jobs, covering query startup, checkpointing and reading the output."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any, ClassVar, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyflow import schemas
from tallyflow.functions.times import interval_text
from tallyflow.operators.frames import empty_dataframe
from tallyflow.sinks.tables import SnapshotTable, Table
from tallyflow.storage import temporary_tables
from tallyflow.streaming.defaults import stream_defaults

AnyTable = TypeVar("AnyTable", bound=Table)


@dataclass
class StreamJob(ABC):
    """A streaming job that maintains the output at ``path``. Progress and state are stored under ``checkpoint``."""

    spark: SparkSession
    path: str
    checkpoint: str
    interval: timedelta = timedelta(seconds=10)
    records: str = field(default="messages", kw_only=True)
    """The record type that the source provides."""

    reads: ClassVar[str] = "messages"
    """The record type that the job consumes: messages, documents or changes."""
    needs_order: ClassVar[bool] = True
    """Whether correct results require batches in arrival order."""
    takes_late_rows: ClassVar[bool] = False
    """Whether the job should nevertheless read a live source as is, rather than have late rows diverted."""

    @classmethod
    def takes(cls, record_type: str) -> bool:
        """Return whether the job accepts this record type. Messages are decoded for a job that reads documents."""
        return record_type == cls.reads or (record_type, cls.reads) == (
            "messages",
            "documents",
        )

    @property
    def identity(self) -> StructType:
        """The columns that uniquely identify a record: a message's partition and offset, or a landed document's id."""
        return schemas.MESSAGE_ID if self.records == "messages" else schemas.DOCUMENT_ID

    @property
    def arrival_order(self) -> tuple[str, ...]:
        return "received_at", *self.identity.names

    def start(self, stream: DataFrame, until_caught_up: bool = False) -> StreamingQuery:
        """Start the query. Trigger every ``interval`` or, if ``until_caught_up``, process available data and stop."""
        self.prepare()
        trigger = (
            {"availableNow": True}
            if until_caught_up
            else {"processingTime": interval_text(self.interval)}
        )
        writer = self._writer(self.transform(stream)).trigger(**trigger)
        with stream_defaults(self.spark, self.checkpoint):
            return writer.option(
                "checkpointLocation", f"{self.checkpoint}/progress"
            ).start()

    def prepare(self) -> None:
        """Run any batch setup needed before the query starts. Called on every start; a no-op by default."""

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming query plan."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Create the writer that sends the transformed stream to the sink."""


@dataclass
class AppendJob(StreamJob):
    """A job whose rows are final when they are emitted. Spark's file sink appends each exactly once."""

    schema: ClassVar[StructType]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.path)
        )


@dataclass
class ForeachBatchJob(StreamJob):
    """A job that writes each micro-batch of new and updated rows to its ``table`` using ``foreachBatch``."""

    table: Table = field(init=False, repr=False, compare=False)

    def start(self, stream: DataFrame, until_caught_up: bool = False) -> StreamingQuery:
        self._stream_id: Future[str] = Future()
        query = super().start(stream, until_caught_up)
        self._stream_id.set_result(query.id)
        return query

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. ``label`` uniquely identifies the batch and is stable across replays."""

    def read(self) -> DataFrame:
        return self.table.read()

    def carried(self, kind: type[AnyTable], name: str, *args: Any) -> AnyTable:
        """Return a state table that persists across batches. Retention is zero because it has no other readers."""
        return kind(
            self.spark,
            f"{self.checkpoint}/carried/{name}",
            *args,
            retention=timedelta(0),
        )

    def seed(
        self,
        history_path: str,
        build_seed: Callable[[DataFrame], DataFrame],
        schema: StructType,
    ) -> DataFrame:
        """Return a stream whose first batch is ``build_seed`` applied to the stored table at ``history_path``."""
        table = self.carried(SnapshotTable, "seed", schema)
        if table.latest_label() is None:
            with temporary_tables():
                table.replace(
                    build_seed(
                        self.spark.read.schema(schemas.STORED).parquet(history_path)
                    )
                )
        return table.stream()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query's session disables adaptive query execution, and with it skew handling.
        # The union rebinds the batch to the job's own session.
        job_session_df = empty_dataframe(self.spark, batch_df.schema).union(batch_df)
        with temporary_tables():
            # Batch ids restart with a new checkpoint, so the label also includes the query id.
            self.apply(job_session_df, f"{self._stream_id.result()}-{batch_id}")


@dataclass
class DeduplicatingJob(ForeachBatchJob):
    """A job that keeps state for every transaction to detect duplicates.

    By default state never expires and grows with the data. To bound it, set ``remember`` to a TTL for transactions
    that are not seen again; a duplicate that arrives later may then be treated as new. Set it before the first start,
    because it determines how the state is keyed.
    """

    remember: timedelta | None = None
