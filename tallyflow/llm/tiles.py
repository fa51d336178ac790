"""Compare bucket members pairwise in tasks of bounded size, without generating a row for every pair.

A large bucket is hash-partitioned into blocks, and each *tile* (a single block or a pair of blocks) is compared as a
unit. Members of the same ``group`` need no comparison, so tiles that fall entirely within a bucket's largest group are
never generated. A huge bucket of duplicates that have already been grouped therefore takes linear time.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyflow.llm.batches import map_rows
from tallyflow.operators.joins import null_safe_join


class Tile(NamedTuple):
    bucket: int
    nodes: np.ndarray
    groups: np.ndarray
    sides: np.ndarray
    """Two members should be compared in this tile if they differ in both side and group."""
    payloads: list[tuple]
    """One tuple of the members' values for each payload column."""


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[Tile], Iterable[tuple]],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare`` to every tile and return the rows it yields as a DataFrame with the given ``schema``.

    ``members`` has the integer columns ``bucket``, ``node`` and ``group``, and is read twice. ``payloads`` has one row
    per ``node``. Any two members of a bucket that are in different groups are compared in exactly one tile.
    """
    in_largest_group = col("group") == col("largest")
    node_hash = xxhash64("bucket", "node")
    inner_block = col("outer_blocks") + pmod(
        node_hash, col("blocks") - col("outer_blocks")
    )
    block = (
        when(col("blocks") == 1, 0)
        .when(in_largest_group, inner_block)
        .otherwise(pmod(node_hash, "outer_blocks"))
    )
    num_partners = when(in_largest_group, col("outer_blocks")).otherwise(col("blocks"))
    members_with_counts = null_safe_join(
        members, _bucket_block_counts(members, block_size), ["bucket"]
    )
    payload_cols = payloads.drop("node").columns
    tiled_df = (
        members_with_counts.select(
            "bucket",
            "node",
            "group",
            block.alias("block"),
            num_partners.alias("partners"),
        )
        .join(payloads, "node")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "block", "node", "group", *payload_cols)
    )

    def process_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (bucket, low, high), tile_rows in groupby(rows, key=itemgetter(0, 1, 2)):
            blocks, nodes, groups, *values = list(zip(*tile_rows))[3:]
            yield from compare(
                Tile(
                    bucket,
                    *map(np.array, (nodes, groups, nodes if low == high else blocks)),
                    values
                )
            )

    tile_key = ["bucket", "low", "high"]
    return map_rows(
        tiled_df.repartition(*tile_key).sortWithinPartitions(*tile_key, "node"),
        process_partition,
        schema,
    )


def _bucket_block_counts(members: DataFrame, block_size: int) -> DataFrame:
    """Return each multi-group bucket's ``largest`` group, total ``blocks``, and ``outer_blocks`` for other groups."""
    bucket_sizes = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), F.max(struct("count", "group")).alias("top"))
        .filter("size > top.count")
    )
    fits_one_block = col("size") <= block_size
    outer_blocks = ceil((col("size") - col("top.count")) / block_size)
    total_blocks = outer_blocks + when(fits_one_block, 0).otherwise(
        ceil(col("top.count") / block_size)
    )
    return bucket_sizes.select(
        "bucket",
        col("top.group").alias("largest"),
        total_blocks.alias("blocks"),
        outer_blocks.alias("outer_blocks"),
    )
