"""Tests that tiled comparison covers each candidate pair exactly once and keeps tile sizes bounded."""

import itertools

from tallyflow.llm.tiles import compare_in_tiles
from tests.comparing import collect_sorted_values
from tests.llm.corpus import table


def test_compares_cross_group_pairs_exactly_once_in_bounded_tiles(spark):
    buckets = {
        1: {node: max(node, 199) for node in range(230)},
        2: {0: 0, 1: 0, 2: 2},
        3: {5: 5, 6: 5},
    }
    rows = [
        (bucket, node, group)
        for bucket, groups in buckets.items()
        for node, group in groups.items()
    ]
    members_df = table(spark, rows, "bucket long, node long, group long")

    def generate_pairs(tile):
        for a, b in itertools.combinations(range(len(tile.nodes)), 2):
            if tile.groups[a] != tile.groups[b] and tile.sides[a] != tile.sides[b]:
                yield tile.bucket, tile.nodes[a], tile.nodes[b], len(tile.nodes)

    pairs_df = compare_in_tiles(
        members_df,
        spark.range(230).toDF("node"),
        generate_pairs,
        "bucket long, a long, b long, size long",
        10,
    )
    actual = collect_sorted_values(pairs_df, "bucket", "a", "b", "size")
    assert [row[:3] for row in actual] == [
        (bucket, a, b)
        for bucket, groups in buckets.items()
        for a, b in itertools.combinations(groups, 2)
        if groups[a] != groups[b]
    ]
    assert max(size for *_, size in actual) < 40
