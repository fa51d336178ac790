"""Graph algorithms implemented with joins and aggregations, without collecting any node's adjacency list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    when,
)

from tallyflow.operators.joins import null_safe_join
from tallyflow.storage import materialize, materialize_coalesced

# Iterations between score checkpoints. Bounds the query plan size and the recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots get no row of their own.

    ``edges`` has two node columns. The algorithm alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and even
    long chains converge in a logarithmic number of iterations in practice. Each iteration is materialized.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).filter("node <> root")
    while True:
        directed_edges = materialize_coalesced(directed_edges.distinct())
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(materialize_coalesced(_large_star(directed_edges)))


def bipartite_page_rank(
    edges: DataFrame, ranked_side: str, other_side: str, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and ``degree`` of the nodes on one side of an undirected bipartite graph.

    ``edges`` has one row per edge, with node columns ``ranked_side`` and ``other_side`` and a ``weight``. It is read
    once per iteration, so materialize it. Each side's scores depend only on the other side's previous scores,
    so each iteration computes only one side.
    """
    sides = [
        other_side if remaining % 2 else ranked_side
        for remaining in range(iterations, -1, -1)
    ]
    # Scores are linear in their initial value, so initialize them to 1 and normalize by the node count at the end.
    scores = _score_nodes(edges, sides[0], lit(1.0))
    for iteration, (src, dst) in enumerate(zip(sides, sides[1:])):
        contributions = scores.select(
            src, (col("score") / col("strength")).alias("share")
        )
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            contributions = materialize(contributions)
        incoming_score = F.sum(col("share") * col("weight"))
        scores = _score_nodes(
            null_safe_join(edges, contributions, [src]),
            dst,
            1 - damping + damping * incoming_score,
        )
    node_count = edges.agg(
        count_distinct(ranked_side) + count_distinct(other_side)
    ).scalar()
    return scores.select(
        ranked_side, (col("score") / node_count).alias("score"), "degree"
    )


def _score_nodes(edges: DataFrame, side: str, score: Column) -> DataFrame:
    return edges.groupBy(side).agg(
        score.alias("score"),
        F.sum("weight").alias("strength"),
        count("*").alias("degree"),
    )


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        directed_edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return null_safe_join(directed_edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = directed_edges.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return null_safe_join(directed_edges, min_neighbours, ["node"]).select(
        relinked_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = directed_edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_greater)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("is_greater").alias("has_lesser")
    )
    return degrees.filter("has_lesser AND degree > 1").isEmpty()
