"""Jobs that run each operator on its full table with production settings, given a SparkSession and data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from tallyflow.llm import (
    bpe,
    chat,
    chat_layouts,
    embeddings,
    minhash,
    mixing,
    quality,
    repeats,
    sharding,
    toxicity,
    urls,
)
from tallyflow.llm.columns import or_empty, word_count
from tallyflow.sources.tables import table_path
from tallyflow.storage import materialize

TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the ids are ``held_out``: their labels are excluded from training."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    learned_insults = toxicity.learn_insults(
        docs_df, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.score_toxicity(docs_df, learned_insults)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "n_toxic_clauses"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs_df, load_tokenizer(tokenizer_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    A document's size is the UTF-8 byte length of its text plus 16 bytes of framing overhead.
    """
    text_bytes = or_empty("text").cast("binary")
    doc_stats_df = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sharded_df = sharding.assign_shards(
        materialize(doc_stats_df), shards, col("text_hash"), col("size"), col("doc_id")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs_df = read(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    plan_df = mixing.plan_mix(
        docs_df, mixing.round_robin_weights(docs_df, SOURCE_WEIGHTS), col("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def chat_digests(records_df: DataFrame) -> DataFrame:
    """Format chat records in any supported layout and compute per-conversation counts and checksums from the text."""
    return chat.digest_conversations(
        chat.format_conversations(chat_layouts.canonical_turns(records_df))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, connected component and keep flag at cosine similarity >= 0.95."""
    return embeddings.find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and keep flag at four-word shingle similarity >= 0.8."""
    return minhash.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), minhash.MinHashConfig(shingle_words=4)
    )


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100 or more bytes that duplicate earlier text, and checksum the remainder."""
    n_bytes = octet_length(or_empty("text")).cast("long")
    return repeats.find_duplicate_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and keep flag."""
    return quality.evaluate_quality(read(spark, data_dir, "documents")).drop(
        "lang", "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's reputation in the link graph."""
    classified_df = urls.classify_urls(read(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )
