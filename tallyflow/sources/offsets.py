"""Topic offset utilities. Offset tables have one row per partition, whose ``position`` is the next offset to read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, when

# Maximum number of offset rows, at 16 bytes each, that is safe to broadcast.
_MAX_BROADCAST_OFFSETS = 1_000_000


def get_committed_offsets(saved_offsets_df: DataFrame) -> DataFrame:
    """Return each partition's last committed offset, or null. The latest commit applies even if it is a rewind."""
    committed_at = when(col("is_committed"), col("saved_at"))
    return saved_offsets_df.groupBy("partition_id").agg(
        max_by("next_offset", committed_at).alias("position")
    )


def get_end_offsets(messages_df: DataFrame) -> DataFrame:
    """Return each partition's end offset: its highest message offset plus one."""
    return messages_df.groupBy("partition_id").agg(
        (F.max("log_offset") + 1).alias("position")
    )


def with_consumer_offsets(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Left join each message to its partition's consumer offset.

    A topic has few partitions, so shuffling on the join key would leave most tasks idle. The offsets are therefore
    counted and broadcast if small enough. Materialize ``offsets_df`` first to keep the count cheap.
    """
    if offsets_df.count() <= _MAX_BROADCAST_OFFSETS:
        offsets_df = broadcast(offsets_df)
    return messages_df.join(offsets_df, "partition_id", "left")


def is_unread() -> Column:
    """Return whether a message is at or after its partition's consumer offset. With no offset, all are unread."""
    return col("position").isNull() | (col("log_offset") >= col("position"))


def filter_unread(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return messages at or after the given offsets, even if those exact offsets no longer exist. Supports streams."""
    return (
        with_consumer_offsets(messages_df, offsets_df)
        .filter(is_unread())
        .drop("position")
    )
