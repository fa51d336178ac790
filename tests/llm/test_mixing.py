"""Tests for source mixing: targets match an iterative capped allocation, and sampled sizes approximate them."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyflow.llm.columns import word_count
from tallyflow.llm.mixing import MixConfig, round_robin_weights, mix_sources, plan_mix
from tests.comparing import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)

DOC_SIZE_SCHEMA = "doc_id long, source string, words long"
WEIGHT_SCHEMA = "source string, weight double"


def _reference_capped_allocation(sizes: dict, weights: dict) -> dict:
    capped: set = set()
    while True:
        uncapped = sizes.keys() - capped
        size_per_weight = (
            sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        ) / sum(map(weights.get, uncapped))
        over_cap = {
            source
            for source in uncapped
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: (
                    3 * sizes[source]
                    if source in capped
                    else size_per_weight * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = [
        "",
        "B",
        "a",
        "src10",
        "src2",
        "￿",
        "\U0001f600",
        *(f"\U0001f601{i:02}" for i in range(30)),
        None,
    ]
    docs_df = table(
        spark, [(i, name, 1) for i, name in enumerate(names * 2)], DOC_SIZE_SCHEMA
    )
    assert collect_by_id(round_robin_weights(docs_df, (1, 2, 3)), "weight") == {
        name: i % 3 + 1 for i, name in enumerate(names)
    }


def test_mix_approximates_source_targets_and_is_deterministic(spark):
    rng = random.Random(1)
    counts = {"hot": 3000, "b": 40, "c": 420, "d": 900, None: 500}
    weights = {"hot": 1, "b": 3, "c": 3, "d": 2, None: 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, rng.randint(0, 200)) for doc_id, source in enumerate(sources)
    ]
    sizes = {
        source: sum(words for _, row_source, words in rows if row_source == source)
        for source in counts
    }
    targets = _reference_capped_allocation(sizes, weights)
    assert [source for source in counts if targets[source] == 3 * sizes[source]] == [
        "b",
        "c",
    ]

    docs_df = table(spark, rows, DOC_SIZE_SCHEMA)
    weights_df = table(spark, weights.items(), WEIGHT_SCHEMA)
    plan = collect_by_id(
        plan_mix(docs_df, weights_df, col("words")),
        "source",
        "size",
        "source_size",
        "target",
        "copies",
    )
    sampled_sizes = Counter()
    for source, size, source_size, target, copies in plan.values():
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(copies - target / source_size) < 1
        sampled_sizes[source] += size * copies
    assert sampled_sizes == pytest.approx(targets, rel=0.01)

    copy_counts = Counter(
        collect_sorted_values(
            mix_sources(docs_df.repartition(7), weights_df, col("words")), "doc_id"
        )
    )
    assert copy_counts == Counter({doc_id: row[-1] for doc_id, row in plan.items()})


def test_excludes_unweighted_or_empty_sources_and_enforces_max_repeats(spark):
    docs_df = table(
        spark,
        [
            (1, "a", 5),
            (2, "unlisted", 50),
            (3, "zero", 50),
            (4, "blank", None),
            (5, "a", -3),
        ],
        DOC_SIZE_SCHEMA,
    )
    weights_df = table(
        spark,
        [("a", 1.0), ("a", 1.0), ("zero", 0.0), ("blank", 1.0), ("absent", 9.0)],
        WEIGHT_SCHEMA,
    )
    plan = collect_by_id(
        plan_mix(docs_df, weights_df, col("words"), MixConfig(max_repeats=4)),
        "target",
        "copies",
    )
    assert plan == {1: (20.0, 4), 2: (0.0, 0), 3: (0.0, 0), 4: (0.0, 0), 5: (20.0, 4)}


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, None, text) for text in [*EDGE_CASE_TEXTS, "word " * 200_000] * 2]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, source string, text string"),
        "row size rate seed document",
    )
    weights_df = round_robin_weights(docs_df, [1])
    plan_df = plan_mix(docs_df, weights_df, word_count("text"))
    assert collect_sorted_values(plan_df, "size") == sorted(
        [0, 0, 0, 1, 1, 1, 4, 2, 200_000] * 2
    )
    mixed_df = mix_sources(docs_df, weights_df, word_count("text"), MixConfig(share=2))
    assert mixed_df.columns == docs_df.columns and collect_sorted_values(
        mixed_df, "size"
    ) == ["own"] * 2 * len(rows)


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], DOC_SIZE_SCHEMA)
    assert (
        mix_sources(docs_df, round_robin_weights(docs_df, [1]), col("words")).collect()
        == []
    )
