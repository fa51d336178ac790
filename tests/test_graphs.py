import random
from collections import Counter

import pytest

from tallyflow.operators.graphs import bipartite_page_rank, connected_components
from tests.builders import make_df
from tests.comparing import collect_sorted_values


def _reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    star_edges = [(1_500, leaf) for leaf in range(1_000, 1_300)]
    sparse_edges = [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *star_edges[:5],
        *sparse_edges,
        (3_000, 3_000),
    ]
    roots_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    )
    expected = sorted(
        (node, root)
        for node, root in _reference_components(edges).items()
        if node != root
    )
    assert collect_sorted_values(roots_df, "node", "root") == expected


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank_matches_reference_power_iteration(spark, iterations):
    rng = random.Random(0)
    # The same IDs appear on both sides of the bipartite graph but identify different nodes.
    weights = Counter(
        (rng.choice([0, rng.randrange(12)]), rng.randrange(5)) for _ in range(60)
    )
    directed_edges = [
        (("payer", payer), ("shop", shop), weight)
        for (payer, shop), weight in weights.items()
    ]
    directed_edges += [(dst, src, weight) for src, dst, weight in directed_edges]
    out_weights = Counter()
    for src, _, weight in directed_edges:
        out_weights[src] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(
            out_weights, 0.15 / len(out_weights)
        )
        for src, dst, weight in directed_edges:
            scores[dst] += 0.85 * previous_scores[src] * weight / out_weights[src]

    rows = [
        {"payer": payer, "shop": shop, "weight": weight}
        for (payer, shop), weight in weights.items()
    ]
    edges_df = make_df(spark, rows, "payer int, shop int, weight long")
    ranks_df = bipartite_page_rank(edges_df, "shop", "payer", iterations, 0.85)
    expected = {node: score for (side, node), score in scores.items() if side == "shop"}
    assert dict(collect_sorted_values(ranks_df, "shop", "score")) == pytest.approx(
        expected, rel=1e-12
    )
