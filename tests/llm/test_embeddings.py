"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tallyflow.llm import embeddings
from tallyflow.llm.embeddings import ProjectionForest, find_near_duplicate_vectors
from tallyflow.llm.tiles import compare_in_tiles
from tests.builders import INFINITY, NAN
from tests.comparing import collect_sorted_values
from tests.llm.corpus import (
    collect_by_id,
    reference_components,
    table,
    with_conflicting_columns,
)


def _make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def _brute_force_duplicates(vectors: np.ndarray) -> dict[int, tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    }


def _collect_near_duplicates(
    spark, vectors, forest: ProjectionForest = ProjectionForest(), kind: str = "double"
) -> dict[int, tuple]:
    vectors_df = table(
        spark, enumerate(vectors), f"vec_id long, embedding array<{kind}>"
    )
    return collect_by_id(
        find_near_duplicate_vectors(vectors_df, forest),
        "n_links",
        "component_id",
        "kept",
    )


def test_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((400, 32)))
    vectors += [
        _make_vector_at_cosine(rng, vectors[0], rng.uniform(0.96, 1))
        for _ in range(200)
    ]
    vectors += (
        [_make_vector_at_cosine(rng, vectors[1], 0.999) for _ in range(200)]
        + [vectors[1]] * 30
        + [4 * vectors[2]]
    )
    for _ in range(20):
        vectors.append(_make_vector_at_cosine(rng, vectors[-1], 0.96))
    shuffled = rng.permutation(np.array(vectors, dtype=np.float32))
    actual = _collect_near_duplicates(
        spark, shuffled, ProjectionForest(leaf_rows=16, miss_rate=1e-6), "float"
    )
    assert actual == _brute_force_duplicates(shuffled.astype(float))


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((2000, 64))
    neighbors = [
        _make_vector_at_cosine(rng, base, 0.95 + (-1e-9 if i % 2 else 1e-9))
        for i, base in enumerate(base_vectors)
    ]
    actual = _collect_near_duplicates(
        spark, [*base_vectors, *neighbors], ProjectionForest(leaf_rows=32)
    )
    assert sum(actual[vec_id][0] for vec_id in range(0, 2000, 2)) >= 998
    assert sum(actual[vec_id][0] for vec_id in range(1, 2000, 2)) == 0


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    rng, group_counts = np.random.default_rng(3), []
    base_vectors = rng.standard_normal((300, 64))

    def spy_compare_in_tiles(members_df, *args):
        group_counts.append(members_df.select("group").distinct().count())
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(embeddings, "compare_in_tiles", spy_compare_in_tiles)
    actual = _collect_near_duplicates(
        spark,
        [
            *base_vectors,
            *(_make_vector_at_cosine(rng, base_vectors[0], 0.995) for _ in range(6000)),
        ],
    )
    assert actual == {
        vec_id: (0, vec_id, True) if 0 < vec_id < 300 else (6000, 0, vec_id == 0)
        for vec_id in range(6300)
    }
    assert set(group_counts) == {300}


def test_links_extreme_magnitudes_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
        [-INFINITY, 1.0],
    ] * 2
    actual = _collect_near_duplicates(
        spark, [[1e300, 1e300], [1e-320, 1e-320], [1.0, 1.0, 0.0], *invalid_vectors]
    )
    assert actual == {0: (1, 0, True), 1: (1, 0, False)} | {
        vec_id: (0, vec_id, True) for vec_id in range(2, 17)
    }


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0])]
    vectors_df = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>"), "node n_links digest"
    )
    actual = collect_sorted_values(
        find_near_duplicate_vectors(vectors_df),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    assert actual == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert _collect_near_duplicates(spark, []) == {}


def test_forest_scales_with_row_count_and_rejects_invalid_threshold():
    (small_trees, small_depth), (large_trees, large_depth) = ProjectionForest().shape(
        10**4
    ), ProjectionForest().shape(10**9)
    assert small_trees < large_trees < 40 and small_depth < large_depth
    with pytest.raises(ValueError):
        ProjectionForest(threshold=1.5)
