"""Utilities for managing directories and materializing intermediate tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path))

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of the entries matching a glob pattern relative to this directory."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def file_sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching the pattern, keyed by URI."""
        return {
            status.getPath().toUri().toString(): status.getLen()
            for status in self._matches(pattern)
        }

    def read_text(self, filename: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        path = self._hadoop_path(f"{self.path}/{filename}")
        if not self._file_system.exists(path):
            return None
        with closing(self._file_system.open(path)) as file:
            return file.readAllBytes().decode()

    def add_text(self, filename: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_path, path = (
            self._hadoop_path(f"{self.path}/{name}")
            for name in (f".{uuid.uuid4().hex}", filename)
        )
        with closing(self._file_system.create(temp_path)) as file:
            file.write(text.encode())
        if not self._file_system.rename(temp_path, path):
            raise OSError(f"Cannot add {filename} to {self.path}.")

    def _matches(self, pattern: str) -> list:
        return (
            self._file_system.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
            or []
        )


class OwnedFolder(Folder):
    """A uniquely named directory written only by this process, and therefore the only kind it can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}_{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path(self.path), True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path(self.path))


_temp_folders: ContextVar[list[OwnedFolder]] = ContextVar("temporary")


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """The library's part of the folder that all executors share, which ``spark.checkpoint.dir`` names.

    Only a single-machine session may go without the setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyflow-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallyflow"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary table under the shared root and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the planner accurate size stats.
    It is deleted when the enclosing ``temporary_tables`` block exits, or on application exit if there is none.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_coalesced(df: DataFrame) -> DataFrame:
    """Materialize into one file per core, so that narrow rows do not produce a small file per shuffle partition."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate tables it materialized."""
    folder = OwnedFolder(spark, get_shared_root(spark), "step")
    outer_folders = _temp_folders.get(None)
    if outer_folders is not None:
        outer_folders.append(folder)
    with temporary_tables():
        df = build_fn()
        df.write.parquet(folder.path)
    if outer_folders is None:
        folder.remove_on_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block. Write all results before leaving it."""
    folders: list[OwnedFolder] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()
