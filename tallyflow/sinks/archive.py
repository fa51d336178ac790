"""An archive of raw messages, partitioned by arrival date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, crc32, isnull, length

from tallyflow import schemas
from tallyflow.operators.frames import empty_dataframe
from tallyflow.sinks.commits import Commit, CommitLog

_PARTITION_COLUMN = "arrival_date"
_COMPACTED_SUFFIX = "-compacted"


class MessageArchive:
    """Stores each write as a commit partitioned by date. A compaction supersedes all earlier files for its dates."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = CommitLog(spark, path)

    def append(self, messages: DataFrame, label: str = "") -> None:
        """Append ``messages``, skipping the write if a non-empty ``label`` matches that of the latest batch."""
        if not label or label != self._latest_batch():
            self._log.add(
                _with_arrival_date(messages)
                .write.partitionBy(_PARTITION_COLUMN)
                .parquet,
                label,
            )

    def compact(self, days: Iterable[date]) -> None:
        """Compact any of the given ``days`` that span multiple directories into evenly sized files."""
        paths_by_day = self.folders()
        if fragmented_days := [
            day for day in days if len(paths_by_day.get(day, ())) > 1
        ]:
            rebalanced = _with_arrival_date(self.read(fragmented_days)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            writer = rebalanced.sortWithinPartitions(
                _PARTITION_COLUMN, *schemas.MESSAGE_ID.names
            ).write.partitionBy(_PARTITION_COLUMN)
            self._log.add(
                writer.option("compression", "zstd").parquet,
                self._latest_batch() + _COMPACTED_SUFFIX,
            )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all messages, or only those for ``days`` without scanning other partitions."""
        paths_by_day = self.folders()
        paths = [
            path
            for day in (paths_by_day if days is None else set(days))
            for path in paths_by_day.get(day, ())
        ]
        if not paths:
            return empty_dataframe(self.spark, schemas.TOPIC_RECORD)
        return self.spark.read.schema(schemas.TOPIC_RECORD).parquet(*paths)

    def manifest(self, days: Iterable[date] | None = None) -> DataFrame:
        """Compute counts, offset ranges and a checksum per day and topic partition from the archived files."""
        return (
            _with_arrival_date(self.read(days))
            .groupBy(_PARTITION_COLUMN, "partition_id")
            .agg(
                count("*").alias("message_count"),
                count_if(isnull("value")).alias("null_count"),
                F.min("log_offset").alias("first_offset"),
                F.max("log_offset").alias("last_offset"),
                F.sum(length("value")).alias("byte_count"),
                F.sum(crc32("value")).alias("checksum"),
            )
            .fillna(0, ["byte_count", "checksum"])
        )

    def folders(self) -> dict[date, list[str]]:
        """Return the active partition directories for each day. Cleanup may delete the others."""
        committed_paths = {commit.path for commit in self._log.live()}
        paths_by_day: dict[date, list[str]] = {}
        for path in sorted(self._log.folder.glob(f"commit=*/{_PARTITION_COLUMN}=*")):
            commit_path, _, partition_value = path.rpartition(f"/{_PARTITION_COLUMN}=")
            if commit_path in committed_paths:
                day = date.fromisoformat(partition_value)
                if Commit.at(commit_path).label.endswith(_COMPACTED_SUFFIX):
                    paths_by_day.pop(day, None)
                paths_by_day.setdefault(day, []).append(path)
        return paths_by_day

    def _latest_batch(self) -> str:
        latest_commit = self._log.latest()
        return (
            latest_commit.label.removesuffix(_COMPACTED_SUFFIX) if latest_commit else ""
        )


def _with_arrival_date(messages: DataFrame) -> DataFrame:
    return messages.select(
        *schemas.TOPIC_RECORD.names,
        col("received_at").cast("date").alias(_PARTITION_COLUMN),
    )
