"""Mix sources to target weights by upsampling or downsampling their documents.

Token counts are summed per source, and each source's sampling rate is its target divided by its size. A document is
emitted floor(rate) times, plus once more if a hash of its id is below the rate's fractional part. Sampling does not
depend on partitioning or a random generator, so it is deterministic across reruns and task retries, and texts are not
shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    isnan,
    isnull,
    least,
    lit,
    struct,
    try_divide,
)

from tallyflow.llm.columns import pack_row, uniform_hash
from tallyflow.operators.joins import null_safe_join
from tallyflow.operators.ordered import ordered_window, running_count, running_sum
from tallyflow.storage import materialize, materialize_result


@dataclass(frozen=True)
class MixConfig:
    share: float = 1.0
    """Target size of the mix, as a multiple of the corpus size."""
    max_repeats: int = 3
    """Cap on each source's target, as a multiple of its size. The excess is redistributed to the others by weight."""
    seeds: Sequence[int] = range(16)
    """Candidate seeds. Each source uses the one that gets closest to its target, which matters for small sources."""

    def __post_init__(self):
        if self.share < 0 or self.max_repeats < 1 or not self.seeds:
            raise ValueError(
                "A mix needs a share of at least 0, max_repeats of at least 1 and a seed."
            )


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = materialize(
        docs.select("source", isnull("source").alias("unnamed")).distinct()
    )
    numbered_sources = ordered_window(
        sources, [], ["unnamed", "source"], number=running_count()
    )
    weight_index = ((col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_sources.select(
        "source",
        get(lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, size: Column, settings: MixConfig = MixConfig()
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and the number of ``copies`` to emit.

    ``docs`` must have ``doc_id`` and ``source`` columns, and ``weights`` must have ``source`` and ``weight``. A null
    source is treated like any other. Sources with no positive weight or no tokens get zero copies, and a source listed
    more than once has its weights summed. Null or negative sizes count as 0. Duplicate rows are all counted, and rows
    with the same id, including null, share a sampling hash. Input columns with the same names as the added columns are
    overwritten.
    """
    sized_docs = docs.select(
        pack_row(docs, "size", "source_size", "target", "copies"),
        "doc_id",
        "source",
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    # Materialize so that Spark broadcasts the source plan if it is small, and otherwise splits skewed join partitions.
    source_plan = materialize_result(
        docs.sparkSession,
        lambda: _plan_sources(materialize(sized_docs.drop("row")), weights, settings),
    )
    copies = _copy_count(col("seed")).alias("copies")
    return null_safe_join(sized_docs, source_plan, ["source"]).select(
        "row.*", "size", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, settings: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated the number of times computed by ``plan_mix``."""
    packed_docs = docs.select(
        pack_row(docs).alias("document"), "doc_id", "source", size.alias("size")
    )
    plan = plan_mix(packed_docs, weights, col("size"), settings)
    return plan.select(inline(array_repeat("document", "copies")))


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixConfig
) -> DataFrame:
    """Compute each source's size, target, sampling rate and seed."""
    positive_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    weighted_sources = null_safe_join(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        positive_weights.groupBy("source").agg(
            F.sum(col("weight").cast("double")).alias("weight")
        ),
        ["source"],
        "left",
    )
    rates = materialize(_with_sampling_rates(materialize(weighted_sources), settings))
    seed_errors = [
        struct(
            F.abs(F.sum(_copy_count(seed) * col("size")) - col("target")).alias("miss"),
            seed.alias("seed"),
        )
        for seed in (lit(value).cast("long") for value in settings.seeds)
    ]
    best_seed = array_min(array(*seed_errors))["seed"].alias("seed")
    return (
        null_safe_join(doc_sizes, rates, ["source"])
        .groupBy(*rates.columns)
        .agg(best_seed)
    )


def _with_sampling_rates(sources: DataFrame, settings: MixConfig) -> DataFrame:
    """Allocate the token budget by weight, subject to each source's cap (water-filling).

    Sources reach their caps in order of cap / weight. For each source, assume all earlier ones are capped and divide
    the remaining budget by the remaining weight. The maximum of these ratios is the allocation per unit of weight.
    """
    cap = col("source_size") * settings.max_repeats
    weight = col("weight")
    corpus_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = ordered_window(
        sources.filter(weight > 0).withColumn("full_at", cap / weight),
        [],
        ["full_at", "source"],
        filled=running_sum(cap),
        weighed=running_sum(weight),
    )
    remaining_budget = settings.share * (corpus_size or 0) - (col("filled") - cap)
    remaining_weight = greatest(lit(total_weight) - col("weighed"), lit(0.0)) + weight
    tokens_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least(cap.cast("double"), tokens_per_weight * coalesce(weight, lit(0.0)))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _copy_count(seed: Column) -> Column:
    base_copies = floor("rate")
    return (
        base_copies
        + (uniform_hash(seed, "doc_id") < col("rate") - base_copies).cast("int")
    ).cast("int")
