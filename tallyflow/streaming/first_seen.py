"""Deterministic deduplication for streams.

``dropDuplicates`` keeps whichever duplicate a batch happens to process first, although duplicates may differ
in their non-key columns. These operators use update-mode aggregations instead. They keep the first row
in arrival order, emit it once and without delay, and combine duplicates before the shuffle.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    current_timestamp,
    explode,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
    window,
)

from tallyflow.functions.times import interval_text, to_instant
from tallyflow.operators.dedup import first_per_key
from tallyflow.streaming.state import pre_aggregate

# Input is in arrival order, so this watermark delay only guards against a source wrongly declared as ordered.
_WINDOW_GRACE = timedelta(hours=1)


def first_seen(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_ttl: timedelta | None = None,
) -> DataFrame:
    """Emit the first row for each key, in the batch where the key first appears.

    Keys stay in state indefinitely or, if ``state_ttl`` is set, until they have not been seen for that long.
    """
    if state_ttl:
        return first_after_inactivity(stream, keys, order_by, state_ttl).select(
            *stream.columns
        )
    deduped_df = first_per_key(
        _with_batch_timestamp(stream),
        keys,
        order_by,
        _is_new=_all_in_one_batch(lit(True)),
    )
    return deduped_df.where("_is_new").select(*stream.columns)


def first_seen_with_lookup(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookup_df: DataFrame,
    lookup_key_cols: Sequence[str],
    requested_keys: Column,
) -> DataFrame:
    """Emit each key's first row as the struct ``first``, and the lookup rows a batch requests as the struct ``fact``.

    ``lookup_df`` is a stream that arrives entirely in the first batch and is unique on ``lookup_key_cols``.
    ``requested_keys`` is an array of lookup keys for each input row. Lookup rows are held in the aggregation state,
    and requesting one updates its group, so update mode emits it. A batch thus reads only the lookup rows it needs.
    """
    lookup_key = struct(*lookup_key_cols).alias("subject")
    keyed_lookup_df = lookup_df.select(lookup_key, struct("*").alias("fact"))
    lookup_keys = array_prepend(
        requested_keys.cast(
            f"array<{keyed_lookup_df.schema['subject'].dataType.simpleString()}>"
        ),
        None,
    )
    is_input_row = col("subject").isNull()
    key, row, sort_key = (
        when(is_input_row, struct(*columns))
        for columns in (keys, stream.columns, order_by)
    )
    return (
        _with_batch_timestamp(stream)
        .withColumn("subject", explode(lookup_keys))
        .select(
            "subject",
            key.alias("key"),
            row.alias("row"),
            sort_key.alias("place"),
            "_batch",
        )
        .unionByName(keyed_lookup_df, allowMissingColumns=True)
        .groupBy("key", "subject")
        .agg(
            when(_all_in_one_batch(lit(True)), min_by("row", "place")).alias("first"),
            when(F.max("_batch").isNotNull(), F.max("fact")).alias("fact"),
        )
        .where("first IS NOT NULL OR fact IS NOT NULL")
        .select("first", "fact")
    )


def first_seen_unaggregated(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_ttl: timedelta | None = None,
) -> DataFrame:
    """Like ``first_seen``, for use before a custom stateful operator, which Spark forbids after an aggregation.

    Each batch is first reduced to the earliest row per key, which makes ``dropDuplicates`` deterministic.
    """
    key_cols = list(keys)
    sort_keys = [(name, "ascending") for name in order_by]

    def deduplicate(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sorted_table = pa.Table.from_batches(batches).sort_by(sort_keys)
        is_duplicate = (
            sorted_table.select(key_cols)
            .to_pandas(types_mapper=pd.ArrowDtype)
            .duplicated()
        )
        return sorted_table.filter(~is_duplicate.to_numpy()).to_batches()

    def deduplicate_each_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from deduplicate([batch])

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # This loads one partition into memory, which is bounded by the micro-batch size limit.
        if partition_batches := list(batches):
            yield from deduplicate(partition_batches)

    # Adding zero normalizes -0.0 to 0.0, which Arrow would otherwise treat as distinct keys.
    normalized_df = stream.withColumns(
        {name: col(name) + 0 for name in keys if dict(stream.dtypes)[name] == "double"}
    )
    deduped_df = (
        normalized_df.mapInArrow(deduplicate_each_batch, normalized_df.schema)
        .repartition(*keys)
        .mapInArrow(deduplicate_partition, normalized_df.schema)
    )
    if state_ttl is None:
        return deduped_df.dropDuplicates(key_cols)
    watermarked_df = deduped_df.withColumn(
        "arrival", to_instant("received_at")
    ).withWatermark("arrival", interval_text(state_ttl))
    return watermarked_df.dropDuplicatesWithinWatermark(key_cols).drop("arrival")


def first_after_inactivity(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap: timedelta
) -> DataFrame:
    """Emit each key's first row and any row that arrives more than ``gap`` after the key's previous row.

    Time is divided into buckets of length ``gap``. Only a key's first row in a bucket can qualify, and whether
    it does depends on the key's last row in the previous bucket. A sliding window of two buckets holds both, and the
    watermark evicts its state after the second bucket ends.
    """
    non_key_cols = [name for name in stream.columns if name not in keys]
    in_second_bucket = in_second_half()
    is_after_gap = col("_before").isNull() | (
        col("_first.received_at") > col("_before") + gap
    )
    return (
        with_arrival_windows(_with_batch_timestamp(stream), 2 * gap, slide=gap)
        .groupBy(*keys, "window")
        .agg(
            min_by(
                struct(*non_key_cols), when(in_second_bucket, struct(*order_by))
            ).alias("_first"),
            F.max(when(~in_second_bucket, col("received_at"))).alias("_before"),
            _all_in_one_batch(in_second_bucket).alias("_is_new"),
        )
        .where(col("_is_new") & is_after_gap)
        .select(*keys, "_first.*")
    )


def drop_local_duplicates(stream: DataFrame) -> DataFrame:
    """Drop nearby exact duplicates map-side, without a shuffle or state. Use before ``dropDuplicates``.

    On a stream, ``dropDuplicates`` shuffles every duplicate, so a heavily duplicated row would overload one task.
    An aggregation cannot do this step when another follows, because update mode allows only one.
    """
    return pre_aggregate(stream, stream.columns, {})


def with_arrival_windows(
    stream: DataFrame, length: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Assign each row to a tumbling ``window`` on received_at, or to several sliding windows if ``slide`` is set.

    State keyed by the window is evicted once the watermark passes the window's end.
    """
    return (
        stream.withColumn("arrival", to_instant("received_at"))
        .withWatermark("arrival", interval_text(_WINDOW_GRACE))
        .withColumn(
            "window",
            window("arrival", interval_text(length), interval_text(slide or length)),
        )
    )


def in_second_half() -> Column:
    """Return whether a row's received_at falls in the second half of its ``window``."""
    start = unix_micros("window.start")
    end = unix_micros("window.end")
    return 2 * unix_micros(to_instant("received_at")) >= start + end


def _with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Tag rows with ``current_timestamp``, which is constant per micro-batch and used only as a batch identifier."""
    return stream.withColumn("_batch", current_timestamp())


def _all_in_one_batch(condition: Column) -> Column:
    """Return an aggregate that checks whether a group's rows matching ``condition`` all arrived in the same batch.

    Update mode emits a group only when the current batch updates it, so for an emitted group this means "new".
    """
    batch_timestamp = when(condition, col("_batch"))
    return F.min(batch_timestamp) == F.max(batch_timestamp)
