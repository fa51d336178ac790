"""Offset gaps and lag per topic partition for a stopped consumer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    length,
    when,
)

from tallyflow.operators.ordered import ordered_window, previous_row
from tallyflow.sources.offsets import (
    get_committed_offsets,
    is_unread,
    with_consumer_offsets,
)
from tallyflow.sources.tables import read_table
from tallyflow.storage import materialize


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets, between two messages or from the consumer's position up to the first message.

    unread_count is the number of offsets in a range that the consumer has not yet passed.
    """
    offset_ranges = materialize(
        _get_offset_ranges(read_table(spark, data_dir, "topic_messages"))
    )
    with_previous = ordered_window(
        offset_ranges, ["partition_id"], ["first"], before=previous_row("last")
    )
    gaps = with_consumer_offsets(
        with_previous, _read_committed_offsets(spark, data_dir)
    ).withColumns(
        {
            "first_missing": coalesce(col("before.last") + 1, "position"),
            "last_missing": col("first") - 1,
        }
    )
    return gaps.filter("first_missing <= last_missing").selectExpr(
        "partition_id",
        "first_missing",
        "last_missing",
        "last_missing - first_missing + 1 AS missing_count",
        "greatest(0, last_missing - greatest(first_missing, position) + 1) AS unread_count",
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, messages_per_second: int = 500
) -> DataFrame:
    """Report each partition's backlog and its catch-up time at ``messages_per_second`` per partition."""
    committed_offsets = _read_committed_offsets(spark, data_dir)
    message_sizes = (
        read_table(spark, data_dir, "topic_messages")
        .withColumn("bytes", length("value"))
        .drop("value")
    )
    backlogs = (
        with_consumer_offsets(message_sizes, committed_offsets)
        .groupBy("partition_id")
        .agg(
            (F.max("log_offset") + 1).alias("end_offset"),
            count_if(is_unread()).alias("unread_count"),
            F.sum(when(is_unread(), col("bytes"))).alias("unread_bytes"),
            F.min(when(is_unread(), col("received_at"))).alias("oldest_unread_at"),
        )
    )
    return (
        committed_offsets.withColumnRenamed("position", "saved_offset")
        .join(backlogs, "partition_id", "full")
        .fillna(0, ["unread_count", "unread_bytes"])
        .withColumn("catch_up_seconds", ceil(col("unread_count") / messages_per_second))
    )


def _read_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_committed_offsets(read_table(spark, data_dir, "consumer_offsets"))
    )


def _get_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return contiguous offset ranges from ``first`` to ``last``, split at multiples of 64.

    Offsets are packed into 64-bit bitmaps before the shuffle, which reduces its size by up to a factor of 64.
    """
    bitmaps = messages.groupBy(
        "partition_id", expr("log_offset & -64").alias("base")
    ).agg(expr("bit_or(shiftleft(1L, int(log_offset & 63)))").alias("present"))

    def unpack_offsets(bitmap: str) -> Column:
        return expr(
            f"filter(sequence(base, base + 63), offset -> getbit({bitmap}, int(offset - base)) = 1)"
        )

    range_starts = unpack_offsets("present & ~shiftleft(present, 1)").alias("first")
    range_ends = unpack_offsets("present & ~shiftrightunsigned(present, 1)").alias(
        "last"
    )
    return bitmaps.select("partition_id", inline(arrays_zip(range_starts, range_ends)))
