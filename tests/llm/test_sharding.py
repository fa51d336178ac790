"""Tests for shard assignment against the optimal contiguous partitioning, found by brute-force capacity search."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyflow.llm import sharding
from tallyflow.llm.sharding import assign_shards, write_shards
from tests.comparing import collect_sorted_values
from tests.llm.corpus import table, with_conflicting_columns


def _make_sharded_df(spark, keys_and_sizes, num_shards):
    df = table(
        spark,
        [(i, *row) for i, row in enumerate(keys_and_sizes)],
        "id long, key long, bytes long",
    )
    return assign_shards(df, num_shards, col("key"), col("bytes"), col("id"))


def _get_shard_sizes(sharded_df) -> list[int]:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for shard, slot, key, size in collect_sorted_values(
        sharded_df, "shard", "slot", "key", "bytes"
    ):
        shard_sizes[shard] += size or 0
        slots_by_shard[shard].append(slot)
        shards_by_key[key].add(shard)
    assert all(
        indices == list(range(len(indices)))
        for indices in [list(slots_by_shard), *slots_by_shard.values()]
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    return list(shard_sizes.values())


def _min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    for capacity in itertools.count(max(max(sizes), sum(sizes) // num_shards)):
        shards_used, load = 1, 0
        for size in sizes:
            shards_used, load = (
                (shards_used, load + size)
                if load + size <= capacity
                else (shards_used + 1, size)
            )
        if shards_used <= num_shards:
            return capacity


@pytest.mark.parametrize(("fan_out", "width"), [(8, 2**63), (256, 500)])
def test_contiguous_partitioning_minimizes_max_shard_size(
    spark, monkeypatch, fan_out, width
):
    monkeypatch.setattr(sharding, "FAN_OUT", fan_out)
    rng = random.Random(fan_out)
    keys = [-width, width - 1, *(rng.randrange(-width, width) for _ in range(600))]
    rows = sorted(
        (key, min(900, int(10 * rng.paretovariate(1.1))))
        for key in [*keys, *rng.choices(keys, k=300)]
    )
    group_sizes = [
        sum(size for _, size in group)
        for _, group in itertools.groupby(rows, key=lambda row: row[0])
    ]

    sharded_df = _make_sharded_df(spark, rows, 7)
    shard_sizes = _get_shard_sizes(sharded_df)
    assert (len(shard_sizes), max(shard_sizes), sum(shard_sizes)) == (
        7,
        _min_shard_capacity(group_sizes, 7),
        sum(group_sizes),
    )
    shards_in_key_order = [
        shard for _, shard in collect_sorted_values(sharded_df, "key", "shard")
    ]
    assert shards_in_key_order == sorted(shards_in_key_order)


def test_isolates_hot_key_and_balances_remaining_shards(spark):
    rows = [(-1, 10)] * 450 + [(key, 10) for key in range(900)]
    assert _get_shard_sizes(_make_sharded_df(spark, rows, 10)) == [4500, *[1000] * 9]


@pytest.mark.parametrize(
    ("groups", "loads"), [(0, []), (3, [5, 5, 5]), (6, [5, 5, 5, 5, 10])]
)
def test_uses_as_many_shards_as_group_count_allows(spark, groups, loads):
    assert (
        sorted(
            _get_shard_sizes(
                _make_sharded_df(spark, [(key, 5) for key in range(groups)], 5)
            )
        )
        == loads
    )


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    df = table(
        spark,
        [(None, None, None)] * 2 + [(1, 0, 0), (2, 9, -4)],
        "id long, key long, bytes long",
    )
    df = with_conflicting_columns(df, "row shard block position size")
    sharded_df = assign_shards(df, 2, col("key"), col("bytes"), col("id"))
    assert sharded_df.columns == [*df.drop("shard").columns, "shard", "slot"]
    assert collect_sorted_values(sharded_df, "shard", "slot", "size") == [
        (0, 0, "own"),
        (0, 1, "own"),
        (0, 2, "own"),
        (1, 0, "own"),
    ]


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(
        _make_sharded_df(spark, [(key, 1) for key in range(200)], 2),
        str(tmp_path / "shards"),
    )
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
