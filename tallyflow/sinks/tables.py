"""Fault-tolerant Parquet tables for jobs that may be interrupted and restarted at any point.

Tables are merge-on-read: a write adds a commit with only its own rows, and readers combine the commits.
Streaming jobs pass the batch label to every write and to every read of their own earlier output,
so a replayed batch sees the same state as its first attempt and leaves the table in the same state.
"""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow import schemas
from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.frames import empty_dataframe
from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.rollups import sum_subtotals
from tallyflow.sinks.commits import (
    DEFAULT_RETENTION,
    Commit,
    CommitLog,
    SaveFn,
    commit_number,
)

Transform = Callable[[DataFrame], DataFrame]


def drain(df: DataFrame) -> None:
    """Evaluate ``df`` and discard the result. A stream commits its state only if the batch is fully consumed."""
    df.write.format("noop").mode("append").save()


@dataclass
class Table:
    """A directory of Parquet commits, each partitioned by ``partition_by``.

    Commits superseded by this instance remain readable for ``retention``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _: KW_ONLY
    partition_by: Sequence[str] = ()
    retention: timedelta = DEFAULT_RETENTION

    # Number of commits of equal span to compact into one. This keeps both the live commit count and
    # write amplification logarithmic in the number of writes.
    merge_factor: ClassVar[int] = 16

    def __post_init__(self):
        self._log = CommitLog(self.spark, self.path, self.retention)

    def read(self, before: str = "") -> DataFrame:
        """Read the current table, or its state prior to the write with the label ``before``."""
        return self._contents(self._commits(before))

    def latest_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        commits = self._log.live()
        return commits[-1].label if commits else None

    def superseded_paths(self) -> list[str]:
        """Return the commit paths that new readers no longer use. They may be deleted while no job is writing."""
        return self._log.unused(self._commits_to_keep())

    def _commits(self, before: str = "") -> list[Commit]:
        return self._log.before(before) if before else self._log.live()

    def _commits_to_keep(self) -> list[Commit]:
        return self._log.live()

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            schemas.struct(self.schema, commit=schemas.STRING)
        )
        return reader.option("basePath", self._log.folder.path).parquet(
            *[commit.path for commit in commits]
        )

    def _contents(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) > 1:
            df = self._combine(df.withColumn("commit", commit_number()))
        return df.selectExpr(*self.schema.names)

    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple commits. The ``commit`` column holds each row's commit number."""
        return df

    def _write(self, df: DataFrame, label: str, keep: Transform | None = None) -> None:
        if self._log.ends_with(label):
            drain(df)
            return
        # Compact before writing: earlier commits are final, but this one may still be replayed.
        self._make_room(label, keep)
        self._log.add(self._saver(df), label)

    def _make_room(self, label: str, keep: Transform | None) -> None:
        while True:
            candidates = self._log.before(label)[-self.merge_factor :]
            if (
                len(candidates) < self.merge_factor
                or candidates[0].span != candidates[-1].span
            ):
                return
            compacted_df = self._contents(candidates)
            self._log.merge(
                candidates, self._saver(keep(compacted_df) if keep else compacted_df)
            )

    def _saver(self, df: DataFrame) -> SaveFn:
        return (
            df.selectExpr(*self.schema.names)
            .write.partitionBy(*self.partition_by)
            .parquet
        )


class AppendTable(Table):
    """An append-only table."""

    def append(
        self, df: DataFrame, label: str = "", keep: Transform | None = None
    ) -> None:
        """Append ``df``. If earlier commits are compacted, ``keep`` selects which of their rows are retained."""
        self._write(df, label, keep)


@dataclass
class KeyedTable(Table):
    """A table with one row per key. The highest ``version`` is kept, with ties broken by the latest commit."""

    keys: Sequence[str]
    version: Sequence[str] = ()

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, which must have unique keys. Matching rows are replaced in full, including with nulls."""
        self._write(df, label)

    def _combine(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, [*self.version, "commit"])


@dataclass
class TotalsTable(Table):
    """A table with one row of totals per key, updated incrementally without reading the existing totals."""

    keys: Sequence[str]

    def add(self, increments_df: DataFrame, label: str = "") -> None:
        """Add the increments, which may be negative, to each key's totals, inserting rows for new keys."""
        self._write(self._combine(increments_df), label)

    def _combine(self, df: DataFrame) -> DataFrame:
        return sum_subtotals(df.select(*self.schema.names), self.keys)


@dataclass
class PeriodTable(Table):
    """A table divided into periods, such as days, each of which is always overwritten in full."""

    period: str

    def replace_periods(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the periods present in ``df``, leaving the others unchanged."""
        self._write(df, label)

    def _combine(self, df: DataFrame) -> DataFrame:
        latest_commits_df = df.groupBy(self.period).agg(F.max("commit").alias("commit"))
        return null_safe_join(
            df, latest_commits_df, [self.period, "commit"], "left_semi"
        )


class SnapshotTable(Table):
    """A table that is fully overwritten by each write."""

    def replace(self, df: DataFrame, label: str = "") -> None:
        self._write(df, label)

    def stream(self) -> DataFrame:
        """Return a stream that delivers the entire current snapshot in its first micro-batch."""
        return self.spark.readStream.schema(self.schema).parquet(
            self._commits()[-1].path
        )

    def _commits(self, before: str = "") -> list[Commit]:
        return super()._commits(before)[-1:]

    def _commits_to_keep(self) -> list[Commit]:
        # Keep the previous snapshot too, since a replay of the latest write reads from it.
        return self._log.live()[-2:]

    def _make_room(self, label: str, keep: Transform | None) -> None:
        self._log.supersede_all_but_newest()


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``df`` and return the table's new contents."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
