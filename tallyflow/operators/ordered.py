"""Skew-tolerant window functions over ordered groups that may be too large for one task.

``Window.partitionBy(key)`` sorts all of a key's rows in a single task, so groups are counted first and only
non-skewed groups use a plain window. Skewed groups are range-partitioned by (keys, order_by) into *slices* of similar
size. Each slice is processed independently, and the state it needs from other slices (a running total, the previous
row) is carried over through a table with at most two rows per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tallyflow.functions.columns import ColumnOrName, alias_columns
from tallyflow.operators.joins import null_safe_join
from tallyflow.storage import materialize

# Groups with at most this many rows are processed in a single task.
MAX_TASK_ROWS = 200_000
# Only the N largest groups are sliced. Any other group holds less than 1/N of all rows.
_MAX_SLICED_GROUPS = 20_000

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps so that it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Apply the window function to a key's ordered rows within one slice."""
    summarize: Callable[[Column], Column]
    """Aggregate those rows into the summary that other slices need, given the sort key as a struct."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over value from the summaries, given a window over the key's slices."""
    combine: Callable[[Column, Column], Column]
    """Combine the slice-local value with the carry-over value, which may be null."""


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value`` per key, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summarize=lambda sort_key: F.sum(value),
        carry=lambda summary, slice_window: F.sum(summary).over(
            _cumulative_frame(slice_window, -1)
        ),
        combine=lambda local, carried: coalesce(local + carried, local, carried),
    )


def running_count() -> WindowMeasure:
    """Return a measure for the one-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative maximum of ``value`` per key, including the current row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_cumulative_frame(window, 0)),
        summarize=lambda sort_key: F.max(value),
        carry=lambda summary, slice_window: F.max(summary).over(
            _cumulative_frame(slice_window, -1)
        ),
        combine=greatest,
    )


def group_count() -> WindowMeasure:
    """Return a measure for the total row count per key."""
    return WindowMeasure(
        within=lambda window: count("*").over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summarize=lambda sort_key: count("*"),
        carry=lambda summary, slice_window: F.sum(summary).over(
            _cumulative_frame(slice_window, Window.unboundedFollowing)
        ),
        combine=lambda local, carried: coalesce(carried, local),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct; null for a key's first row."""
    return _adjacent_row_measure(struct(*columns), lag, max_by)


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct; null for a key's last row."""
    return _adjacent_row_measure(struct(*columns), lead, min_by)


def ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each of the ``measures``, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a key. With no ``keys``, all rows form one group.
    ``df`` is read more than once; materialize it first if it is expensive to compute.
    """
    return _union_parts(
        [
            _with_measures(part, keys, order_by, measures)
            for part in _split_skewed_groups(df, keys, order_by)
        ]
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_columns`` within a key to its first row.

    Null equals null and NaN equals NaN. Adds ``run_no`` (one-based), ``run_length``,
    ``before`` (the previous run's values) and ``after`` (the ``order_by`` columns of the next run's first row).
    """
    row_measures = {
        "before": previous_row(*value_columns),
        "_position": running_count(),
        "_rows": group_count(),
    }
    run_measures = {
        "run_no": running_count(),
        "after": next_row(*order_by, "_position"),
    }

    def find_runs(part: DataFrame) -> DataFrame:
        run_starts = _with_measures(part, keys, order_by, row_measures).filter(
            ~col("before").eqNullSafe(struct(*value_columns))
        )
        return _with_measures(
            materialize(run_starts) if _SLICE_COLUMN in part.columns else run_starts,
            keys,
            order_by,
            run_measures,
        )

    runs = _union_parts(
        [find_runs(part) for part in _split_skewed_groups(df, keys, order_by)]
    )
    run_length = coalesce("after._position", col("_rows") + 1) - col("_position")
    output_columns = {
        "run_length": run_length,
        "after": col("after").dropFields("_position"),
    }
    return runs.withColumns(output_columns).drop("_position", "_rows")


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` into non-skewed rows and, if any groups are skewed, their rows with a slice number added."""
    # Groups with colliding hashes are counted together, which at worst slices a group unnecessarily.
    group_hash = f"xxhash64({', '.join(['0', *keys])})"
    group_sizes = df.groupBy(expr(group_hash)).count()
    skewed_groups = (
        group_sizes.filter(col("count") > MAX_TASK_ROWS)
        .orderBy(desc("count"))
        .take(_MAX_SLICED_GROUPS)
    )
    if not skewed_groups:
        return [df]
    is_skewed = expr(
        f"{group_hash} IN ({', '.join(f'{digest}L' for digest, _ in skewed_groups)})"
    )
    sliced = (
        df.filter(is_skewed)
        .repartitionByRange(*keys, *order_by)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    # Range boundaries are sampled, so materialize once to give all downstream reads the same slices.
    return [df.filter(~is_skewed), materialize(sliced)]


def _union_parts(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [part.drop(_SLICE_COLUMN) for part in parts])


def _with_measures(
    part: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    if _SLICE_COLUMN in part.columns:
        return _with_sliced_measures(part, keys, order_by, measures)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return part.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _with_sliced_measures(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    results = {
        name: m.combine(m.within(window), col(f"_carried.{name}"))
        for name, m in measures.items()
    }
    # Only a slice's first and last keys can span slices, so the broadcast has at most two rows per shuffle partition.
    carried = broadcast(_compute_slice_carries(sliced, keys, order_by, measures))
    return null_safe_join(sliced, carried, [*keys, _SLICE_COLUMN], "left").select(
        *sliced.columns, *alias_columns(results)
    )


def _compute_slice_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute per-slice carry-over values for each key that spans multiple slices."""
    summaries = struct(
        *alias_columns(
            {name: m.summarize(struct(*order_by)) for name, m in measures.items()}
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carried = struct(
        *alias_columns(
            {
                name: m.carry(col(f"_summary.{name}"), slice_window)
                for name, m in measures.items()
            }
        )
    )
    slice_count = count("*").over(
        _cumulative_frame(slice_window, Window.unboundedFollowing)
    )
    return (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(summaries.alias("_summary"))
        .select(
            *keys,
            _SLICE_COLUMN,
            carried.alias("_carried"),
            slice_count.alias("_slice_count"),
        )
        .filter("_slice_count > 1")
        .drop("_slice_count")
    )


def _adjacent_row_measure(
    row: Column, offset_func: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: offset_func(row).over(window),
        summarize=lambda sort_key: boundary_agg(row, sort_key),
        carry=lambda summary, slice_window: offset_func(summary).over(slice_window),
        combine=coalesce,
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
