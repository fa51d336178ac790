"""Split a corpus into balanced shards without splitting any group, using a minimax contiguous partition.

Groups are ordered by position. A binary search finds the smallest capacity at which a greedy pass fits them into the
shards, and that pass determines the shard boundaries.

The search runs on totals for *ranges* of groups, never on the full list of groups. It first assumes that a multi-group
range can be cut anywhere, which gives a lower bound on the capacity. Spark then splits the few ranges that contain a
cut, and the search is repeated. Once every cut falls between groups, the bound is achieved and is therefore optimal.
"""

from bisect import bisect_left, bisect_right, insort
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyflow.llm.columns import long_array, pack_row
from tallyflow.storage import materialize, temporary_tables

# Approximate maximum number of subranges per split. Each search iteration collects a few times this many rows per cut.
FAN_OUT = 256
# Number of blocks per shard in which slots are numbered independently.
_NUM_BLOCKS = 1024


class _Range(NamedTuple):
    first: int
    last: int
    groups: int
    size: int


def assign_shards(
    df: DataFrame, num_shards: int, position: Column, size: Column, row_id: Column
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Rows with the same integer ``position`` (e.g. a hash of the grouping key) form a group and share a shard.
    A group larger than an even share gets one of the first shards to itself, since it would otherwise set the capacity
    of every shard. Slots are ordered by a hash of ``row_id``, which spreads a group's rows across their shard.

    Null positions and null or negative sizes are treated as 0. Duplicate rows each get a slot. With fewer groups than
    shards, the last shards stay empty. Existing columns with the output names are replaced. ``df`` is read three
    times; materialize it first if it is expensive to compute.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_df = df.select(
        pack_row(df, "shard", "slot"),
        coalesce(position.cast("long"), lit(0)).alias("position"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        row_id.alias("identity"),
    )
    with temporary_tables():
        oversized, starts = _plan_shards(
            materialize(keyed_df.groupBy("position").agg(F.sum("size").alias("size"))),
            num_shards,
        )
    dedicated_shard = (
        nullif(array_position(long_array(oversized), col("position")), lit(0)) - 1
    )
    shard = coalesce(dedicated_shard, len(oversized) + _bisect_bounds(starts)).cast(
        "int"
    )
    return _with_slots(keyed_df.withColumn("shard", shard)).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. Reading a shard's files in name order gives its rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _plan_shards(groups: DataFrame, num_shards: int) -> tuple[list[int], list[int]]:
    """Return the positions of the groups that get a dedicated shard, and the boundaries between the other shards."""
    remaining_size = groups.agg(F.sum("size")).first()[0]
    oversized = []
    for position, size in groups.orderBy(desc("size"), "position").take(num_shards - 1):
        if size * (num_shards - len(oversized)) <= remaining_size:
            break
        oversized.append(position)
        remaining_size -= size
    remaining_groups = groups.filter(~col("position").isin(oversized))
    return oversized, _minimax_boundaries(remaining_groups, num_shards - len(oversized))


def _minimax_boundaries(groups: DataFrame, num_shards: int) -> list[int]:
    ranges = _split_ranges(groups, [_Range(-(2**63), 2**63 - 1, groups=2**63, size=0)])
    while ranges:
        offsets = list(accumulate((r.size for r in ranges), initial=0))
        cuts = _greedy_cuts(
            ranges,
            offsets,
            num_shards,
            _min_shard_capacity(ranges, offsets, num_shards),
        )
        cut_indices = [bisect_right(offsets, cut) - 1 for cut in cuts]
        if any(offsets[index] != cut for index, cut in zip(cut_indices, cuts)):
            to_split = {
                r
                for index in cut_indices
                for r in _neighbouring_ranges(ranges, index)
                if r.groups > 1
            }
        elif not (
            to_split := {r for r in ranges if r.groups > 1 and len(ranges) < num_shards}
        ):
            return [
                ranges[index].first
                for index in _split_largest_shards(cut_indices, offsets, num_shards)
            ]
        ranges = sorted(
            [
                *(r for r in ranges if r not in to_split),
                *_split_ranges(groups, sorted(to_split)),
            ]
        )
    return []


def _min_shard_capacity(
    ranges: list[_Range], offsets: list[int], num_shards: int
) -> int:
    capacities = range(offsets[-1] + 1)
    return bisect_left(
        capacities,
        True,
        key=lambda size: _greedy_cuts(ranges, offsets, num_shards, size) is not None,
    )


def _greedy_cuts(
    ranges: list[_Range], offsets: list[int], num_shards: int, capacity: int
) -> list[int] | None:
    """Fill each shard greedily and return the cut offsets, or None if more than ``num_shards`` are needed."""
    cuts, max_offset = [], capacity
    while max_offset < offsets[-1]:
        if len(cuts) == num_shards - 1:
            return None
        index = bisect_right(offsets, max_offset) - 1
        cuts.append(max_offset if ranges[index].groups > 1 else offsets[index])
        max_offset = cuts[-1] + capacity
    return cuts


def _split_largest_shards(
    starts: list[int], offsets: list[int], num_shards: int
) -> list[int]:
    """Halve the largest shards to fill any the greedy pass left unused. Shards are given by their first range index."""
    bounds = [0, *starts, len(offsets) - 1]
    while len(bounds) <= min(num_shards, len(offsets) - 1):
        splittable = [(low, high) for low, high in pairwise(bounds) if high - low > 1]
        low, high = max(
            splittable, key=lambda interval: offsets[interval[1]] - offsets[interval[0]]
        )
        insort(
            bounds,
            bisect_left(offsets, (offsets[low] + offsets[high]) / 2, low + 1, high - 1),
        )
    return bounds[1:-1]


def _neighbouring_ranges(ranges: list[_Range], index: int) -> list[_Range]:
    """Return a range and its neighbours within ``FAN_OUT`` groups, where its cut may move as earlier cuts are fixed."""
    neighbours = [ranges[index]]
    for side in (
        ranges[max(0, index - FAN_OUT) : index][::-1],
        ranges[index + 1 : index + 1 + FAN_OUT],
    ):
        neighbours += side[
            : bisect_right(list(accumulate(r.groups for r in side)), FAN_OUT)
        ]
    return neighbours


def _split_ranges(groups: DataFrame, ranges: list[_Range]) -> list[_Range]:
    """Split each of the sorted ``ranges`` into single groups if it has few, otherwise into equal-width subranges."""
    shifts = [
        ((r.last - r.first) // FAN_OUT).bit_length() if r.groups > FAN_OUT else 0
        for r in ranges
    ]
    index = col("index")
    subranges = (
        groups.withColumn("index", _bisect_bounds([r.first for r in ranges]) - 1)
        .filter(col("position") <= get(long_array(r.last for r in ranges), index))
        .withColumn("shift", get(long_array(shifts), index).cast("int"))
        .groupBy(index, expr("shiftright(position, shift)"))
        .agg(
            struct(
                F.min("position"), F.max("position"), count("*"), F.sum("size")
            ).alias("part")
        )
    )
    return sorted(_Range(*row.part) for row in subranges.select("part").collect())


def _bisect_bounds(bounds: list[int]) -> Column:
    """Count the sorted ``bounds`` at or below the row's position, using binary search."""
    steps = long_array(
        2**bit for bit in reversed(range(len(bounds).bit_length()))
    ).cast("array<int>")

    def advance(rank: Column, step: Column) -> Column:
        can_advance = get(long_array(bounds), rank + step - 1) <= col("position")
        return when(can_advance, rank + step).otherwise(rank)

    return aggregate(steps, lit(0), advance)


def _with_slots(sharded_df: DataFrame) -> DataFrame:
    """Number each shard's rows block by block, so that no task has to sort a whole shard."""
    blocks_df = sharded_df.withColumn(
        "block", pmod(xxhash64("identity"), lit(_NUM_BLOCKS))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    # Safe to broadcast: at most _NUM_BLOCKS rows per shard, regardless of corpus size.
    offsets = (
        blocks_df.groupBy("shard", "block")
        .count()
        .select("shard", "block", preceding_rows.alias("offset"))
    )
    row_num = row_number().over(
        Window.partitionBy("shard", "block").orderBy("identity", "position", "size")
    )
    return blocks_df.join(broadcast(offsets), ["shard", "block"]).withColumn(
        "slot", col("offset") + row_num - 1
    )
