"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, source mixing and tokenization.

Every stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tallyflow.llm import bpe, jobs, minhash, mixing, quality, repeats
from tallyflow.llm.columns import word_count
from tallyflow.storage import materialize_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike ordinary prose."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (similarity >= 0.8 on five-word shingles)."""
    return minhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 100 bytes or more, keeping the first occurrence. Documents may end up empty."""
    return repeats.remove_duplicate_spans(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source so that word counts match the source weights. Copies keep their id."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(docs, jobs.SOURCE_WEIGHTS), word_count("text")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ``ids``, token count and decoded text."""
    encoded_df = bpe.round_trip(docs, jobs.load_tokenizer())
    return encoded_df.drop("text", "n_chars").withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage completes,
    so at most two stage outputs are stored at a time.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return jobs.read(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_func) = stages
        return materialize_result(
            spark, lambda: stage_func(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
