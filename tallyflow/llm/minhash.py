"""Near-duplicate detection using MinHash LSH with tensored banding, verified against the full shingle sets.

Each document gets m small bands of minhashes (``collections``), and every pair of bands forms the key of one hash
table. This gives about m²/2 tables for the cost of hashing m bands (Andoni and Indyk, "Efficient Algorithms for
Substring Near Neighbor Problem", 2006). Documents that share a key are candidates. No candidate is dropped, but few
pairs need to be generated:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with its most frequent bucket leader, which links large near-duplicate clusters in linear time.
3. In buckets that still span several components, cross-component pairs are filtered with parity bitmaps, which have no
   false negatives (Sandes et al., "Bitmap Filter", 2017). Each node's top candidates are verified first, followed by
   any remaining pairs that could still merge two components.

Boilerplate can produce oversized buckets of unrelated texts. Before step 3, their nodes are re-bucketed by prefix
filtering: any two matching sets must share one of their rarest shingles (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    flatten,
    floor,
    mode,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.llm.batches import map_rows, splitmix64_mix
from tallyflow.llm.columns import or_empty
from tallyflow.llm.steps import run_with_cleanup
from tallyflow.llm.tiles import Tile, compare_in_tiles
from tallyflow.operators.graphs import connected_components
from tallyflow.operators.joins import null_safe_join
from tallyflow.storage import materialize, materialize_coalesced

_HASH_BATCH_SIZE = 2048
# Candidates verified per node and tile in the first pass. After it, most of the rest are already in the same component.
_FIRST_PARTNERS = 8


@dataclass(frozen=True)
class MinHashConfig:
    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity for two documents to match. The comparison is exact."""
    miss_rate: float = 2e-5
    """Probability that a pair exactly at the threshold shares no LSH key. Drops steeply as similarity increases."""
    collection_size: int = 3
    block_rows: int = 512
    max_bucket_components: int = 2048
    """Buckets with more components are split. This and ``block_rows`` affect only performance, not results."""

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if min(self.shingle_words, self.collection_size, self.block_rows) < 1:
            raise ValueError(
                "shingle_words, collection_size and block_rows must be at least 1"
            )

    @property
    def collections(self) -> int:
        """Minimum number of bands that satisfies ``miss_rate``. A pair is missed if at most one band matches."""
        band_match_prob = self.threshold**self.collection_size
        return next(
            m
            for m in count(2)
            if (1 - band_match_prob) ** (m - 1) * (1 + (m - 1) * band_match_prob)
            <= self.miss_rate
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Shingles are word n-grams over the untruncated text, with A-Z lowercased. A text shorter than one n-gram yields a
    single shingle of all its words. A null or blank text has no shingles and never matches. Rows that share an id are
    treated as one document, represented by the text with the most shingles. Rows with a null id are not compared: they
    are kept, with nulls in the other columns. Other input columns are ignored.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return (
        docs.select("doc_id")
        .join(_find_components(docs, settings), "doc_id", "left")
        .select("*", is_kept)
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all input columns."""
    duplicates = _find_components(docs, settings).filter("doc_id <> component_id")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes of a UTF-8 text in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), dtype=np.uint64
    )
    width = min(shingle_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = (
            splitmix64_mix(shingles) + word_hashes[offset : offset + len(shingles)]
        )
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def _find_components(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long").alias("node"),
        xxhash64("text").alias("text_hash"),
        or_empty("text").cast("binary").alias("text"),
    )

    def build_components() -> DataFrame:
        signatures = materialize(_compute_signatures(texts, settings))
        representative = F.min(struct("node", "text_hash", "collections")).alias(
            "first"
        )
        distinct_sets = materialize(
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative)
            .select("digest", "first.*")
        )
        members = materialize_coalesced(_assign_lsh_buckets(distinct_sets))
        candidates = distinct_sets.join(
            members.select("node").distinct(), "node"
        ).select("node", "text_hash")
        # Candidates grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
        candidate_texts = texts.join(
            candidates.hint("shuffle_hash"), ["node", "text_hash"], "left_semi"
        )
        shingles = materialize(_compute_shingle_sets(candidate_texts, settings))
        roots = _link(members, shingles, settings)
        digest_roots = distinct_sets.join(roots, "node", "left").select(
            "digest", coalesce("root", "node").alias("root")
        )
        return signatures.join(digest_roots, "digest", "left").select(
            col("node").alias("doc_id"),
            "n_shingles",
            coalesce("root", "node").alias("component_id"),
        )

    return run_with_cleanup(docs.sparkSession, build_components)


def _compute_signatures(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Compute each id's shingle count, 128-bit shingle set ``digest`` and band hashes (``collections``)."""
    multipliers = (
        splitmix64_mix(
            np.arange(
                1, settings.collections * settings.collection_size + 1, dtype=np.uint64
            )
        )
        | 1
    )

    def compute_minhashes(rows: Iterable[tuple]) -> Iterator[tuple]:
        for node, text_hash, text in rows:
            shingles = shingle_set(text, settings.shingle_words)
            minhashes = np.full_like(multipliers, 2**64 - 1)
            for start in range(0, len(shingles), _HASH_BATCH_SIZE):
                minhashes = np.minimum(
                    minhashes,
                    np.outer(
                        multipliers, shingles[start : start + _HASH_BATCH_SIZE]
                    ).min(axis=1),
                )
            band_hashes = (
                splitmix64_mix(minhashes)
                .reshape(-1, settings.collection_size)
                .sum(axis=1)
            )
            digest = xxhash.xxh3_128_digest(shingles.tobytes())
            yield node, len(shingles), text_hash, digest, band_hashes.view(np.int64)

    schema = "node long, n_shingles long, text_hash long, digest binary, collections array<long>"
    signatures = map_rows(texts, compute_minhashes, schema)
    largest_set = F.max(struct(*signatures.drop("node").columns)).alias("fullest")
    return signatures.groupBy("node").agg(largest_set).select("node", "fullest.*")


def _assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return one row per ``node`` of each multi-node ``bucket``, with the bucket's minimum node as ``leader``."""
    node_bands = signatures.select("node", explode("collections").alias("collection"))
    # A band hash unique to one node cannot be part of a shared key, so most nodes generate no keys.
    shared_bands = node_bands.groupBy("collection").count().filter("count > 1")
    shared_by_node = (
        null_safe_join(node_bands, shared_bands, ["collection"])
        .groupBy("node")
        .agg(collect_set("collection").alias("halves"))
    )

    def hash_band_pairs(low: Column) -> Column:
        return transform(
            F.filter("halves", lambda high: high > low),
            lambda high: xxhash64(low, high),
        )

    bucket_keys = flatten(transform("halves", hash_band_pairs))
    members = shared_by_node.select("node", explode(bucket_keys).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return null_safe_join(members, buckets.filter("size > 1"), ["bucket"]).select(
        "bucket", "node", "leader"
    )


def _compute_shingle_sets(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Compute each node's full shingle set and a parity ``bitmap`` with at least four bits per shingle."""

    def build_sets_and_bitmaps(rows: Iterable[tuple]) -> Iterator[tuple]:
        for node, _, text in rows:
            shingles = shingle_set(text, settings.shingle_words)
            n_bits = max(64, 4 << (len(shingles) - 1).bit_length())
            parity = (
                np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) % 2
            )
            yield node, shingles.view(np.int64), len(shingles), np.packbits(
                parity
            ).tobytes()

    distinct_texts = texts.dropDuplicates(["node", "text_hash"])
    return map_rows(
        distinct_texts,
        build_sets_and_bitmaps,
        "node long, shingles array<long>, size long, bitmap binary",
    )


def _link(
    members: DataFrame, shingles: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` connected to a node with a smaller id."""
    leader_pairs = (
        members.filter("node <> leader")
        .groupBy("node")
        .agg(mode("leader", deterministic=True).alias("other"))
    )
    roots = connected_components(
        _verify_pairs(leader_pairs, shingles, settings.threshold)
    )
    unresolved = _split_oversized_buckets(
        _unresolved_bucket_members(members, roots), roots, shingles, settings
    )
    roots, pending_buckets = _link_within_buckets(
        unresolved, roots, shingles, settings, _FIRST_PARTNERS
    )
    if pending_buckets.isEmpty():
        return roots
    pending_members = _with_component_group(
        unresolved.join(pending_buckets, "bucket", "left_semi"), roots
    )
    return _link_within_buckets(pending_members, roots, shingles, settings, limit=None)[
        0
    ]


def _link_within_buckets(
    members: DataFrame,
    roots: DataFrame,
    shingles: DataFrame,
    settings: MinHashConfig,
    limit: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Verify up to ``limit`` candidates per node and tile. Return updated roots and buckets with candidates left."""
    find_candidates = partial(
        _top_candidate_pairs, threshold=settings.threshold, limit=limit
    )
    bitmaps = shingles.select("node", "size", "bitmap")
    pair_schema = "node long, other long, group long, other_group long, unfinished long"
    candidate_pairs = materialize_coalesced(
        compare_in_tiles(
            members, bitmaps, find_candidates, pair_schema, settings.block_rows
        )
    )
    edges = _verify_pairs(
        candidate_pairs.drop("unfinished").distinct(), shingles, settings.threshold
    )
    merged_roots = connected_components(edges.select("group", "other_group"))
    remapped_roots = roots.join(merged_roots.toDF("root", "new_root"), "root", "left")
    roots = merged_roots.union(
        remapped_roots.select("node", coalesce("new_root", "root"))
    )
    return (
        roots,
        candidate_pairs.select(col("unfinished").alias("bucket")).dropna().distinct(),
    )


def _with_component_group(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("group")
    )


def _unresolved_bucket_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with each member's component as ``group``.

    Near duplicates collide in most tables, so buckets dominated by the same component are merged to filter it only once.
    """
    labeled_members = _with_component_group(members, roots)
    largest_group = F.max(struct("count", "group"))
    merged_bucket = when(
        2 * largest_group["count"] >= F.sum("count"), xxhash64(largest_group["group"])
    ).otherwise(col("bucket"))
    buckets = labeled_members.groupBy("bucket", "group").count().groupBy("bucket")
    unresolved_buckets = buckets.agg(
        when(F.count("*") > 1, merged_bucket).alias("merged")
    ).dropna()
    rebucketed = null_safe_join(labeled_members, unresolved_buckets, ["bucket"]).select(
        col("merged").alias("bucket"), "node", "group"
    )
    return materialize_coalesced(rebucketed.distinct())


def _split_oversized_buckets(
    members: DataFrame, roots: DataFrame, shingles: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Re-bucket the nodes of oversized buckets by their rarest shared shingles (prefix filtering)."""
    component_counts = members.groupBy("bucket").agg(
        count_distinct("group").alias("components")
    )
    oversized = component_counts.filter(
        col("components") > settings.max_bucket_components
    )
    if oversized.isEmpty():
        return members
    sets_to_rebucket = shingles.join(
        members.join(oversized, "bucket", "left_semi"), "node", "left_semi"
    )
    node_shingles = sets_to_rebucket.select(
        "node", "size", explode("shingles").alias("bucket")
    )
    shared_shingles = null_safe_join(
        node_shingles,
        node_shingles.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
    )
    # A match shares at least this many of a node's shingles, so the min_overlap - 1 most frequent can be skipped.
    min_overlap = floor(col("size") * settings.threshold)
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    prefix_shingles = shared_shingles.withColumn("place", frequency_rank).filter(
        col("place") >= min_overlap
    )
    return materialize(members.join(oversized, "bucket", "left_anti")).union(
        _unresolved_bucket_members(prefix_shingles, roots)
    )


def _top_candidate_pairs(
    tile: Tile, threshold: float, limit: int | None
) -> Iterator[tuple]:
    """Yield each node's top ``limit`` candidates of equal or larger set size, with the bucket id if more remain.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference, even
    when the wider bitmap is XOR-folded to the narrower one's width.
    """
    order = np.argsort(tile.payloads[0], kind="stable")
    nodes, groups, sides, sizes = (
        column[order] for column in (*tile[1:4], np.array(tile.payloads[0]))
    )
    bitmaps = [
        np.frombuffer(tile.payloads[1][index], dtype=np.uint64) for index in order
    ]
    # A tolerance of one shingle, here and below, prevents false negatives caused by rounding.
    ends = np.searchsorted(sizes, sizes / threshold + 1)
    folded = np.empty((0, 0))
    for index, end in enumerate(ends):
        candidates = np.arange(index + 1, end)
        candidates = candidates[
            (groups[candidates] != groups[index]) & (sides[candidates] != sides[index])
        ]
        if not len(candidates):
            continue
        if folded.shape[1] != len(bitmaps[index]):
            folded = np.zeros((len(nodes), len(bitmaps[index])), dtype=np.uint64)
            folded[index:] = [
                np.bitwise_xor.reduce(bitmap.reshape(-1, folded.shape[1]))
                for bitmap in bitmaps[index:]
            ]
        hamming_distances = np.bitwise_count(folded[candidates] ^ folded[index]).sum(
            axis=1
        )
        distance_ratios = hamming_distances / (
            (sizes[index] + sizes[candidates]) * (1 - threshold) / (1 + threshold) + 1
        )
        ranked_candidates = candidates[distance_ratios < 1][
            np.argsort(distance_ratios[distance_ratios < 1], kind="stable")
        ]
        pending_bucket = (
            tile.bucket if limit and len(ranked_candidates) > limit else None
        )
        for candidate in ranked_candidates[:limit]:
            yield nodes[index], nodes[candidate], groups[index], groups[
                candidate
            ], pending_bucket


def _verify_pairs(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Keep pairs whose ``node`` and ``other`` have an exact Jaccard similarity of at least ``threshold``."""
    min_similarity = Fraction(str(threshold))
    other_shingles = shingles.select(
        col("node").alias("other"), col("shingles").alias("others")
    )
    intersection_size = size(array_intersect("shingles", "others")).cast(
        "decimal(10, 0)"
    )
    total_size = (col("size") + size("others")).cast("decimal(11, 0)")
    is_similar = (
        intersection_size * (min_similarity.denominator + min_similarity.numerator)
        >= total_size * min_similarity.numerator
    )
    return (
        pairs.join(shingles, "node")
        .join(other_shingles, "other")
        .filter(is_similar)
        .select(*pairs.columns)
    )
