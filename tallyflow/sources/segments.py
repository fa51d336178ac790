"""Stage rows so that a stream reads them in a given order, in bounded micro-batches.

Rows are sorted into small files, called *segments*, and listed in a manifest in the format that Spark's file sink
writes and its file source reads. The source orders files by manifest timestamp, which here is a sequence number.
Ordering and batch size are therefore independent of file system modification times, and each write is atomic.
"""

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.sinks.commits import Commit, CommitLog
from tallyflow.storage import Folder

_BATCH_ROWS_PER_CORE = 1_000_000
_SEGMENTS_PER_CORE = 4
_MIN_SEGMENT_ROWS = 10_000
_SEGMENT_NAME_PATTERN = re.compile(r"/part-(\d+)-[^/]*c(\d+)\.[^/]*$")

# File sink metadata log format: directory name, version header and compaction interval.
_MANIFESTS = "_spark_metadata"
_VERSION = "v1"
_COMPACT_INTERVAL = 10


def get_batch_row_limit(spark: SparkSession, max_batch_rows: int | None) -> int:
    return (
        max_batch_rows or _BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def files_per_batch(limit: int, max_file_rows: int) -> int:
    """Return how many files of up to ``max_file_rows`` fit in a batch. A stream's checkpoint ties it to its files."""
    if max_file_rows > limit:
        raise ValueError(
            f"This stream began on files of up to {max_file_rows} rows, so max_batch_rows cannot be less."
        )
    return min(limit // max(max_file_rows, 1), 2**31 - 1)


class SegmentFolder:
    """A directory of segments sorted ascending by ``order_by`` and streamed in batches of at most ``limit`` rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        order_by: Sequence[str],
        limit: int,
    ):
        self._spark = spark
        self._schema = schema
        self._order = order_by
        self._limit = limit
        self._log = CommitLog(spark, path)
        self._manifests = Folder(spark, f"{path}/{_MANIFESTS}")

    def is_empty(self) -> bool:
        return self._log.latest() is None

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` unless the latest commit has the same label. Its rows must sort after all existing rows."""
        self._list_latest()
        if not self._log.ends_with(label):
            writer = (df.orderBy(*self._order) if self._order else df).write
            self._log.add(
                writer.option("maxRecordsPerFile", self._segment_rows()).parquet, label
            )
            self._list_latest()

    def stream(self) -> DataFrame:
        self._manifests.create()
        self._list_latest()
        max_batch_files = files_per_batch(self._limit, self._segment_rows())
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", max_batch_files
        )
        return reader.parquet(self._log.folder.path, recursiveFileLookup=True)

    def _segment_rows(self) -> int:
        """Return the segment row limit, sized to give each core several segments per batch. Persisted on first use."""
        folder = self._log.folder
        filename = "_segment_rows"
        if folder.read_text(filename) is None:
            target_segments = (
                _SEGMENTS_PER_CORE * self._spark.sparkContext.defaultParallelism
            )
            folder.add_text(
                filename,
                str(
                    self._limit
                    // min(target_segments, math.ceil(self._limit / _MIN_SEGMENT_ROWS))
                ),
            )
        return int(folder.read_text(filename))

    def _list_latest(self) -> None:
        """Write the latest commit's manifest if it is missing, as it may be after a crash following the commit."""
        commit = self._log.latest()
        if commit is None or self._manifests.glob(
            filename := _manifest_name(commit.last)
        ):
            return
        ids_to_compact = (
            range(commit.last)[-_COMPACT_INTERVAL:]
            if filename.endswith(".compact")
            else ()
        )
        prior_entries = [
            self._manifests.read_text(_manifest_name(batch_id)).removeprefix(_VERSION)
            for batch_id in ids_to_compact
        ]
        self._manifests.add_text(
            filename, "".join([_VERSION, *prior_entries, *self._entries(commit)])
        )

    def _entries(self, commit: Commit) -> list[str]:
        sizes = Folder(self._spark, commit.path).file_sizes("part-*")
        sorted_files = sorted(
            sizes,
            key=lambda file: tuple(
                map(int, _SEGMENT_NAME_PATTERN.search(file).groups())
            ),
        )
        common_fields = {
            "isDir": False,
            "blockReplication": 1,
            "blockSize": 0,
            "action": "add",
        }
        return [
            "\n"
            + json.dumps(
                {
                    "path": file,
                    "size": sizes[file],
                    "modificationTime": sequence_number,
                    **common_fields,
                }
            )
            for sequence_number, file in enumerate(
                sorted_files, start=commit.last << 24
            )
        ]


def _manifest_name(batch_id: int) -> str:
    return (
        str(batch_id) if (batch_id + 1) % _COMPACT_INTERVAL else f"{batch_id}.compact"
    )
