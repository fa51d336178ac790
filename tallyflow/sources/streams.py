"""Streaming sources for consumers.

Each source is a small configuration object with an ``open`` method, which takes a directory for any state
that must persist across restarts.

Micro-batches are unordered by default. For outputs that require arrival order, archives are sorted and live sources
go through the consumer's sequencer, which waits for rows up to the source's ``max_disorder`` late. Set that to None
only for a source that guarantees in-order delivery, such as a single-partition topic.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tallyflow import schemas
from tallyflow.functions.times import to_utc_time
from tallyflow.sinks.tables import SnapshotTable
from tallyflow.sources.offsets import (
    get_committed_offsets,
    get_end_offsets,
    filter_unread,
)
from tallyflow.sources.replay import replay_table

# Schema and arrival-order columns for each supported record type.
RECORD_TYPES = {
    "messages": (schemas.TOPIC_RECORD, schemas.MESSAGE_ORDER),
    "documents": (schemas.LANDED_DOCUMENT, schemas.DOCUMENT_ORDER),
    "changes": (schemas.CHANGE, schemas.CHANGE_ORDER),
}
_START_MODES = ("earliest", "latest")
_OFFSETS_SCHEMA = schemas.struct(partition_id=schemas.LONG, position=schemas.LONG)
_OUT_OF_ORDER_TOLERANCE = timedelta(minutes=1)
_SPLIT_SIZE = "128m"


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic, read from ``start`` if there is no checkpoint. Offsets no longer available are skipped."""

    servers: str
    topic: str
    start: str = "latest"
    max_batch_rows: int | None = None
    max_disorder: timedelta | None = _OUT_OF_ORDER_TOLERANCE
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    records = "messages"

    def __post_init__(self):
        _check_choice("start", self.start, _START_MODES)
        _check_limit("max_batch_rows", self.max_batch_rows)

    def open(self, spark: SparkSession, state_dir: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
            "failOnDataLoss": "false",
            # A topic may have far fewer partitions than the cluster has cores, and they may be heavily skewed.
            "minPartitions": spark.sparkContext.defaultParallelism,
            "maxOffsetsPerTrigger": self.max_batch_rows,
            **self.options,
        }
        reader_options = {
            name: value for name, value in options.items() if value is not None
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**reader_options).load()
        )


@dataclass(frozen=True)
class JsonLinesSource:
    """A watched directory of text files with one message per line.

    Each file is treated as a partition, with its modification time as the arrival time. Offsets increase
    monotonically: a line's offset is the start of its file split plus its index within that split.
    """

    path: str
    max_batch_files: int | None = None
    max_disorder: timedelta | None = _OUT_OF_ORDER_TOLERANCE

    records = "messages"

    def __post_init__(self):
        _check_limit("max_batch_files", self.max_batch_files)

    def open(self, spark: SparkSession, state_dir: str) -> DataFrame:
        def assign_offsets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            line_counts: dict[int, int] = {}
            for batch in batches:
                offsets = batch["log_offset"].to_numpy().copy()
                start = 0
                split_runs = pc.run_end_encode(batch["split"])
                for split_id, end in zip(
                    split_runs.values.to_pylist(), split_runs.run_ends.to_pylist()
                ):
                    offsets[start:end] += line_counts.setdefault(
                        split_id, 0
                    ) + np.arange(end - start)
                    line_counts[split_id] += end - start
                    start = end
                yield batch.drop_columns("split").set_column(
                    1, "log_offset", pa.array(offsets)
                )

        lines_df = (
            _with_fixed_splits(spark)
            .readStream.options(**_file_limit_options(self.max_batch_files))
            .text(self.path)
        )
        messages_df = lines_df.select(
            xxhash64("_metadata.file_name").alias("partition_id"),
            col("_metadata.file_block_start").alias("log_offset"),
            to_utc_time("_metadata.file_modification_time").alias("received_at"),
            col("value").cast("binary"),
            lit(self.path).alias("topic"),
            lit(None).cast("string").alias("message_key"),
            xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
        )
        return _rebind_to_session(spark, messages_df).mapInArrow(
            assign_offsets, schemas.TOPIC_RECORD
        )


@dataclass(frozen=True)
class ParquetFolderSource:
    """A watched landing directory of Parquet files.

    With ``start="latest"``, messages that already exist when the consumer first starts are skipped.
    """

    path: str
    records: str = "messages"
    start: str = "earliest"
    max_batch_files: int | None = None
    max_disorder: timedelta | None = _OUT_OF_ORDER_TOLERANCE

    def __post_init__(self):
        _check_choice("records", self.records, tuple(RECORD_TYPES))
        _check_choice(
            "start",
            self.start,
            _START_MODES if self.records == "messages" else ("earliest",),
        )
        _check_limit("max_batch_files", self.max_batch_files)

    def open(self, spark: SparkSession, state_dir: str) -> DataFrame:
        schema, _ = RECORD_TYPES[self.records]
        stream_df = (
            spark.readStream.schema(schema)
            .options(**_file_limit_options(self.max_batch_files))
            .parquet(self.path)
        )
        if self.start == "earliest":
            return stream_df
        batch_reader = spark.read.schema(schema)
        return filter_unread(
            stream_df,
            _load_or_init_start_offsets(
                spark,
                state_dir,
                lambda: get_end_offsets(batch_reader.parquet(self.path)),
            ),
        )


@dataclass(frozen=True)
class ArchiveSource:
    """A static Parquet table replayed as a stream, sorted by arrival order only if the reader requires it.

    ``saved_offsets`` is the path to another consumer's offset log. If set, reading starts at its committed offsets.
    """

    path: str
    records: str = "messages"
    saved_offsets: str | None = None
    max_batch_rows: int | None = None

    def __post_init__(self):
        _check_choice(
            "records",
            self.records,
            ("messages",) if self.saved_offsets else tuple(RECORD_TYPES),
        )
        _check_limit("max_batch_rows", self.max_batch_rows)

    def open(
        self, spark: SparkSession, state_dir: str, in_order: bool = False
    ) -> DataFrame:
        schema, arrival_order = RECORD_TYPES[self.records]
        order_by, subdir = (
            (arrival_order, "in_order") if in_order else ((), "any_order")
        )
        replay_args = (
            spark,
            self.path,
            schema,
            order_by,
            f"{state_dir}/{subdir}",
            self.max_batch_rows,
        )
        if not self.saved_offsets:
            return replay_table(*replay_args)
        offsets_reader = spark.read.schema(schemas.SAVED_OFFSET)
        offsets_df = _load_or_init_start_offsets(
            spark,
            state_dir,
            lambda: get_committed_offsets(offsets_reader.parquet(self.saved_offsets)),
        )
        return replay_table(
            *replay_args,
            select=lambda messages_df: filter_unread(messages_df, offsets_df),
        )


Source = KafkaSource | JsonLinesSource | ParquetFolderSource | ArchiveSource


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("log_offset"),
        to_utc_time("timestamp").alias("received_at"),
        "value",
        "topic",
        col("key").cast("string").alias("message_key"),
    )


def _load_or_init_start_offsets(
    spark: SparkSession, state_dir: str, compute_offsets: Callable[[], DataFrame]
) -> DataFrame:
    """Return the starting offsets, computed and persisted on the first run so they are stable across restarts."""
    table = SnapshotTable(spark, f"{state_dir}/positions", _OFFSETS_SCHEMA)
    if table.latest_label() is None:
        table.replace(compute_offsets())
    return table.read()


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session whose file splits are deterministic across batches and clusters."""
    session = spark.newSession()
    split_conf = dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
        _SPLIT_SIZE,
    )
    for name, value in (
        spark.conf.getAll | split_conf
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def _rebind_to_session(spark: SparkSession, stream_df: DataFrame) -> DataFrame:
    """Rebind another session's stream to ``spark``. File splits still follow the original session's settings."""
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _file_limit_options(max_batch_files: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": max_batch_files} if max_batch_files else {}


def _check_choice(name: str, value: str, allowed: tuple[str, ...]) -> None:
    if value not in allowed:
        raise ValueError(f"{name} must be {' or '.join(allowed)}, not {value!r}")


def _check_limit(name: str, value: int | None) -> None:
    if value is not None and value < 1:
        raise ValueError(f"{name} must be at least 1")
