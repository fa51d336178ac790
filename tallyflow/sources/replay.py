"""Replay a static Parquet table as a stream of bounded micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.sources.segments import (
    SegmentFolder,
    get_batch_row_limit,
    files_per_batch,
)
from tallyflow.storage import Folder


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    order_by: Sequence[str],
    state_dir: str,
    max_batch_rows: int | None = None,
    select: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Stream the table at ``path``, filtered by ``select``, in micro-batches ordered by ``order_by``.

    Rows are first sorted into segments under ``state_dir``, regardless of table size. The source files are read in
    place only if no ordering is requested and each file fits in a batch. No batch exceeds the row limit.
    """
    row_limit = get_batch_row_limit(spark, max_batch_rows)
    source_df = spark.read.schema(schema).parquet(path)
    segments = SegmentFolder(
        spark, f"{state_dir}/segments", schema, order_by, row_limit
    )
    if segments.is_empty():
        in_place_marker = Folder(spark, f"{state_dir}/read_in_place")
        if not order_by and (
            (max_file_rows := _max_rows_per_file(source_df)) <= row_limit
            or in_place_marker.exists()
        ):
            in_place_marker.create()
            reader = spark.readStream.schema(schema).option(
                "maxFilesPerTrigger", files_per_batch(row_limit, max_file_rows)
            )
            return select(reader.parquet(to_literal_glob(path)))
        segments.append(select(source_df))
    return segments.stream()


def to_literal_glob(path: str) -> str:
    """Return a glob matching only ``path``. The streaming file source accepts a single file only as a glob."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent or '.'}/{{{name}}}"


def _max_rows_per_file(df: DataFrame) -> int:
    return (
        df.select("_metadata.file_path")
        .groupBy("file_path")
        .count()
        .agg({"count": "max"})
        .first()[0]
        or 0
    )
