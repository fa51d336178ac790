"""Detect near-duplicate embeddings using a forest of random-projection spill trees.

Each tree node splits its vectors with its own random hyperplane, and vectors close to the plane are assigned to both
children (Dasgupta and Sinha, "Randomized Partition Trees for Exact Nearest Neighbor Search", 2013). Vectors in the
same leaf are compared by exact cosine similarity. Each leaf emits only per-vector link counts and connectivity, and a
pair is counted only in the first leaf it shares, so the full edge list is never materialized.

The hyperplanes pass through the origin and are generated from a seed. Each task can therefore assign leaves
independently, and the probability of missing a pair depends only on its cosine similarity, not on the rest of the data.

Hyperplanes cannot split a dense cluster of near-duplicates. However, by the triangle inequality, all vectors within
half the threshold angle of a centroid are linked to each other. Links inside such a *ball* are derived from its size,
and in the leaves its members are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    lit,
    md5,
    unhex,
)

from tallyflow.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    splitmix64_mix,
    split_batches,
)
from tallyflow.llm.columns import uniform_hash
from tallyflow.llm.steps import run_with_cleanup
from tallyflow.llm.tiles import Tile, compare_in_tiles
from tallyflow.operators.graphs import connected_components
from tallyflow.storage import materialize

# Size of the shared pool from which tree nodes select their hyperplanes.
_NUM_HYPERPLANES = 1024
# Number of low bits in a leaf id that identify the leaf. The higher bits store the tree index.
_LEAF_BITS = 50
_ROUTING_BATCH_BYTES = 2**18
# Maximum number of vectors sampled to find ball centroids. Balls are only an optimization; links remain exact.
_CENTROID_SAMPLE_SIZE = 2048


@dataclass(frozen=True)
class ProjectionForest:
    threshold: float = 0.95
    """Minimum cosine similarity for two vectors to be linked."""
    miss_rate: float = 1e-4
    """Target probability that a pair exactly at the threshold shares no leaf. Determines the number of trees."""
    min_trees: int = 8
    spill: float = 0.1
    """Margin around a hyperplane, in standard deviations, within which a vector is assigned to both children."""
    leaf_rows: int = 256
    """Target leaf size for uniformly distributed vectors, which sets the depth. Larger leaves are compared in tiles."""
    trees_per_pass: int = 4
    """Number of trees searched per pass, which bounds disk usage."""
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1 and 0 <= self.spill < 1
        ):
            raise ValueError("threshold, miss_rate and spill must lie between 0 and 1")
        if min(self.min_trees, self.leaf_rows, self.trees_per_pass) < 1:
            raise ValueError(
                "min_trees, leaf_rows and trees_per_pass must be at least 1"
            )

    def shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of trees and the tree depth needed for ``n_vectors`` vectors."""
        normal = NormalDist()
        depth = max(
            1,
            math.ceil(
                math.log(self.leaf_rows / max(n_vectors, 1), normal.cdf(self.spill))
            ),
        )
        # A hyperplane splits a pair if their projections, which are correlated normals, lie beyond opposite margins.
        step = 0.005
        residual = NormalDist(sigma=math.sqrt(1 - self.threshold**2))
        projections = np.arange(self.spill + step / 2, 6, step)
        split_prob = (
            2
            * step
            * sum(
                normal.pdf(x) * residual.cdf(-self.spill - self.threshold * x)
                for x in projections
            )
        )
        tree_miss_prob = max(1 - (1 - split_prob) ** depth, self.miss_rate)
        return (
            max(self.min_trees, math.ceil(math.log(self.miss_rate, tree_miss_prob))),
            depth,
        )


def find_near_duplicate_vectors(
    vectors_df: DataFrame, forest: ProjectionForest = ProjectionForest()
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    ``n_links`` counts the other vectors found with cosine similarity at or above the threshold, in double precision.
    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, has no links. Vectors of
    different dimensions are never linked. Rows with the same id count as one vector, using their maximum embedding.
    Rows with a null id are not compared: they are kept, with no links and a null component. Other columns are ignored.
    """
    element_type = (
        "float"
        if vectors_df.schema["embedding"].dataType.simpleString() == "array<float>"
        else "double"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    ).filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    linked_df = run_with_cleanup(
        vectors_df.sparkSession,
        lambda: _link(
            valid_df, forest, np.dtype("f4" if element_type == "float" else "f8")
        ),
    )
    component = coalesce("component_id", "vec_id")
    return (
        vectors_df.select("vec_id")
        .join(linked_df, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _link(valid_df: DataFrame, forest: ProjectionForest, kind: np.dtype) -> DataFrame:
    # Deduplicate identical vectors into a single node that records the number of copies.
    unique_ids_df = valid_df.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    hashed_df = materialize(
        unique_ids_df.withColumn("digest", unhex(md5(col("embedding").cast("string"))))
    )
    distinct_df = hashed_df.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    count = hashed_df.count()
    (trees, depth), centres = forest.shape(count), _find_centroids(
        hashed_df, count, forest
    )
    route = partial(
        _route_vectors, forest=forest, trees=trees, depth=depth, centres=centres
    )
    schema = "digest binary, node long, copies long, vector binary, leaves array<long>, ball long"
    routed_df = materialize(map_batches(distinct_df, route, schema))
    balls_df = (
        routed_df.groupBy("ball")
        .agg(F.min("node").alias("leader"), F.sum("copies").alias("ball_size"))
        .dropna()
    )
    group = coalesce("leader", "node")
    nodes_df = routed_df.join(
        broadcast(materialize(balls_df)), "ball", "left"
    ).withColumn("group", group)
    pass_dfs = [
        materialize(_search_leaves(nodes_df, tree, forest, kind))
        for tree in range(0, trees, forest.trees_per_pass)
    ]
    links_df = reduce(DataFrame.union, pass_dfs)

    node_stats_df = (
        nodes_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            connected_components(
                links_df.select("node", "root").union(nodes_df.select("node", "group"))
            ),
            "node",
            "left",
        )
        .select(
            "digest",
            (coalesce("links", lit(0)) + coalesce("ball_size", "copies") - 1).alias(
                "n_links"
            ),
            coalesce("root", "node").alias("component_id"),
        )
    )
    return hashed_df.join(node_stats_df.filter("n_links > 0"), "digest").select(
        "vec_id", "n_links", "component_id"
    )


def _find_centroids(
    vectors_df: DataFrame, count: int, forest: ProjectionForest
) -> list[np.ndarray]:
    """Estimate the unit-length centroids of clusters too large for one leaf, largest cluster first."""
    sample = (
        vectors_df.filter(uniform_hash("vec_id") * count < _CENTROID_SAMPLE_SIZE)
        .select("embedding")
        .take(_CENTROID_SAMPLE_SIZE)
    )
    min_cluster_size = max(3, forest.leaf_rows * len(sample) / max(count, 1))
    centres = []
    for _, same_dim_vectors in groupby(
        sorted((row.embedding for row in sample), key=len), key=len
    ):
        unit_vectors = _l2_normalize(np.array(list(same_dim_vectors)))
        adjacency = unit_vectors @ unit_vectors.T >= forest.threshold
        for index in np.argsort(-adjacency.sum(axis=1)):
            if len(cluster := np.flatnonzero(adjacency[index])) >= min_cluster_size:
                centres.extend(
                    _l2_normalize(unit_vectors[cluster].mean(axis=0, keepdims=True))
                )
                adjacency[:, cluster] = False
    return centres


def _route_vectors(
    batches: Batches,
    forest: ProjectionForest,
    trees: int,
    depth: int,
    centres: list[np.ndarray],
) -> Iterator[list]:
    """Yield batches of nodes, each with its serialized vector, leaf ids across all trees and first containing ball."""
    planes = np.empty((0, 0))
    for batch in split_batches(batches, _ROUTING_BATCH_BYTES):
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            if planes.shape[1] != dim:
                planes = np.random.default_rng(forest.seed).standard_normal(
                    (_NUM_HYPERPLANES, dim)
                )
            same_dim_batch = batch.filter(dims == dim)
            vectors = same_dim_batch["embedding"].flatten().to_numpy().reshape(-1, dim)
            unit_vectors = _l2_normalize(vectors)
            serialized = [vector.tobytes() for vector in vectors]
            leaves = _assign_leaves(unit_vectors, planes, trees, depth, forest.spill)
            yield [
                *same_dim_batch.columns[:3],
                serialized,
                leaves,
                _assign_balls(unit_vectors, centres, forest.threshold),
            ]


def _assign_balls(
    unit_vectors: np.ndarray, centres: list[np.ndarray], threshold: float
) -> pa.Array:
    # Cosine of half the threshold angle, plus a safety margin well above floating-point error.
    min_similarity = math.sqrt((1 + threshold) / 2) + 1e-9
    ball_ids = np.full(len(unit_vectors), -1)
    for ball_id, centre in enumerate(centres):
        if len(centre) == unit_vectors.shape[1]:
            ball_ids[(ball_ids < 0) & (unit_vectors @ centre >= min_similarity)] = (
                ball_id
            )
    return pa.array(ball_ids, mask=ball_ids < 0)


def _assign_leaves(
    unit_vectors: np.ndarray, planes: np.ndarray, trees: int, depth: int, spill: float
) -> pa.ListArray:
    row_indices_by_tree, leaves = [], []
    for tree in range(trees):
        row_indices = np.arange(len(unit_vectors))
        node_ids = splitmix64_mix(
            np.full(
                len(unit_vectors), (tree << 32) + unit_vectors.shape[1], dtype=np.uint64
            )
        )
        for _ in range(depth):
            projections = np.einsum(
                "ij,ij->i",
                unit_vectors[row_indices],
                planes[node_ids % _NUM_HYPERPLANES],
            )
            left_mask = projections <= spill
            right_mask = projections >= -spill
            row_indices = np.concatenate(
                [row_indices[left_mask], row_indices[right_mask]]
            )
            node_ids = splitmix64_mix(
                np.concatenate([node_ids[left_mask] + 1, node_ids[right_mask] + 2])
            )
        row_indices_by_tree.append(row_indices)
        leaves.append(
            (node_ids >> 64 - _LEAF_BITS).astype(np.int64) + (tree << _LEAF_BITS)
        )
    row_indices = np.concatenate(row_indices_by_tree)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices)),
        np.concatenate(leaves)[np.argsort(row_indices)],
    )


def _search_leaves(
    nodes_df: DataFrame, first_tree: int, forest: ProjectionForest, kind: np.dtype
) -> DataFrame:
    """Search the leaves of one pass's trees and count the new ``links`` per ``node`` and local component ``root``."""
    low = first_tree << _LEAF_BITS
    high = (first_tree + forest.trees_per_pass) << _LEAF_BITS
    pass_leaves = array_distinct(
        F.filter("leaves", lambda leaf: (leaf >= low) & (leaf < high))
    )
    members_df = nodes_df.select(explode(pass_leaves).alias("bucket"), "node", "group")
    payloads_df = nodes_df.select(
        "node",
        "copies",
        "vector",
        F.filter("leaves", lambda leaf: leaf < high).alias("leaves"),
    )
    compare = partial(_compare_tile, threshold=forest.threshold, kind=kind)
    links_df = compare_in_tiles(
        members_df,
        payloads_df,
        compare,
        "node long, root long, links long",
        2 * forest.leaf_rows,
    )
    return links_df.groupBy("node", "root").agg(F.sum("links").alias("links"))


def _compare_tile(tile: Tile, threshold: float, kind: np.dtype) -> Iterator[tuple]:
    copies, serialized, leaves = tile.payloads
    vectors = _rescale_vectors(
        np.frombuffer(b"".join(serialized), kind).reshape(len(serialized), -1)
    )
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1)
    adjacency = (
        (adjacency | adjacency.T)
        & (tile.sides[:, None] != tile.sides)
        & (tile.groups[:, None] != tile.groups)
    )
    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    earlier_leaves = [
        [leaf for leaf in leaves[index] if leaf < tile.bucket]
        for index in linked_indices
    ]
    new_links = adjacency[np.ix_(linked_indices, linked_indices)] & ~_overlap_matrix(
        earlier_leaves
    )
    nodes = tile.nodes[linked_indices]
    link_counts = new_links @ np.array(copies)[linked_indices]
    return zip(
        *(
            column[link_counts > 0].tolist()
            for column in (nodes, nodes[_component_labels(new_links)], link_counts)
        )
    )


def _overlap_matrix(lists: list[list[int]]) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of lists share at least one value."""
    values, columns = np.unique(
        np.array([value for items in lists for value in items], np.int64),
        return_inverse=True,
    )
    incidence = np.zeros((len(lists), len(values)), dtype=np.float32)
    incidence[
        np.repeat(np.arange(len(lists)), [len(items) for items in lists]), columns
    ] = 1
    return incidence @ incidence.T > 0


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, which preserves cosine similarity.

    Scaling avoids overflow and underflow when computing squared norms.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)
