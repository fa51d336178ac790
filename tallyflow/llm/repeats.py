"""Exact substring deduplication using a depth-limited suffix sort of the corpus.

A byte is removed if it falls in a window of ``window`` bytes that also occurs earlier, either in a document with a
smaller id or at an earlier offset in the same document. The first occurrence of a passage is therefore kept. Windows
are matched against the original input, may overlap, and never cross document boundaries. See ``suffix_sort`` for the
sort implementation.

In both public functions, null text is treated as empty and text shorter than a window is unchanged. Texts are searched
in full regardless of length. Null ids sort last. Rows with the same id and text are treated as one document and get
the same result, and different texts with the same id are ordered deterministically. Input columns with the same names
as the added columns are overwritten.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tallyflow.llm.batches import map_batches, with_computed_columns
from tallyflow.llm.columns import or_empty, pack_row, uniform_hash
from tallyflow.llm.steps import run_with_cleanup
from tallyflow.llm.suffix_sort import (
    SPAN_SCHEMA,
    RunPartitioner,
    SuffixSorter,
    find_frequent_hashes,
)
from tallyflow.storage import materialize

# Frequent substrings are detected from a sample of at most _EXCERPTS excerpts of _EXCERPT_BYTES bytes each.
# Like a range partitioner's sample, this only reduces task skew and does not affect the result.
_EXCERPTS = 2048
_EXCERPT_BYTES = 1024
_COMMON_COUNT = 16
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class SubstringDedupConfig:
    window: int = 100
    """Minimum length of a duplicate substring, in bytes. The other settings affect only performance."""
    anchor_bytes: int = 24
    passes: int = 3
    """Number of sequential passes. Each sorts one shard of the suffixes, which reduces peak disk usage."""
    max_carried_bytes: int = 2**21

    def __post_init__(self):
        if min(self.window, self.anchor_bytes, self.passes) < 1:
            raise ValueError("window, anchor_bytes and passes must be at least 1")


def find_duplicate_spans(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Add ``removed_spans`` (maximal ``[start, end)`` ranges of UTF-8 bytes) and the remaining ``kept_bytes``."""

    def compute_spans_and_kept_bytes(batch: pa.Array) -> list:
        texts, spans = zip(*_iter_merged_spans(batch))
        return [
            spans,
            [
                b"".join(segments)
                for segments in map(_segments_outside_spans, texts, spans)
            ],
        ]

    output_schema = (
        "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    )
    annotated = with_computed_columns(
        _with_duplicate_spans(docs, settings, "removed_spans", "kept_bytes"),
        _text_and_spans_struct(),
        compute_spans_and_kept_bytes,
        output_schema,
    )
    return annotated.select("document.*", "removed_spans", "kept_bytes")


def remove_duplicate_spans(
    docs: DataFrame, settings: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate spans from each row's ``text``. A character is dropped if any of its bytes is removed."""

    def remove_spans(batch: pa.Array) -> list:
        kept_segments = (
            _segments_outside_spans(text, spans)
            for text, spans in _iter_merged_spans(batch)
        )
        return [
            [
                "".join(segment.decode(errors="ignore") for segment in segments)
                for segments in kept_segments
            ]
        ]

    deduplicated = with_computed_columns(
        _with_duplicate_spans(docs, settings),
        _text_and_spans_struct(),
        remove_spans,
        "kept string",
    )
    return deduplicated.select(
        col("document").withField("text", col("kept")).alias("document")
    ).select("document.*")


def _with_duplicate_spans(
    docs: DataFrame, settings: SubstringDedupConfig, *excluded_columns: str
) -> DataFrame:
    """Return each ``document`` with its duplicate spans in ``stretches``. A document has fewer spans than bytes."""
    keyed_docs = docs.select(
        pack_row(docs, *excluded_columns).alias("document"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc"),
        xxhash64("text").alias("variant"),
    )
    texts = keyed_docs.select(
        "doc", "variant", lit(0).alias("start"), _text_bytes().alias("bytes")
    )
    duplicate_spans = run_with_cleanup(
        docs.sparkSession, lambda: _collect_duplicate_spans(texts, settings)
    )
    return keyed_docs.join(duplicate_spans, ["doc", "variant"], "left").select(
        "document", "stretches"
    )


def _collect_duplicate_spans(
    texts: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    window = settings.window
    anchor_bytes = min(settings.anchor_bytes, settings.window)
    frequent_hashes = _sample_frequent_hashes(texts, anchor_bytes)
    partitioners = [
        RunPartitioner(window, anchor_bytes, frequent_hashes, shard, settings.passes)
        for shard in range(settings.passes)
    ]
    shard_spans = [
        materialize(
            _sort_and_match_runs(
                texts, partitioner, SuffixSorter(window, settings.max_carried_bytes)
            )
        )
        for partitioner in partitioners
    ]
    spans = reduce(DataFrame.union, shard_spans)
    overflow_runs = spans.filter("bytes IS NOT NULL")
    if not overflow_runs.isEmpty():
        # Anchoring on the full window partitions distinct windows evenly, and identical ones carry over only one run.
        spans = spans.filter("bytes IS NULL").union(
            _sort_and_match_runs(
                overflow_runs, RunPartitioner(window, window), SuffixSorter(window)
            )
        )
    return spans.groupBy("doc", "variant").agg(
        collect_list(struct("start", "end")).alias("stretches")
    )


def _sort_and_match_runs(
    texts: DataFrame, partitioner: RunPartitioner, sorter: SuffixSorter
) -> DataFrame:
    runs = map_batches(
        texts.select("doc", "variant", "start", "bytes"), partitioner, SPAN_SCHEMA
    )
    partitioned_runs = runs.repartition(coalesce("anchor", xxhash64("doc", "start")))
    return map_batches(
        partitioned_runs.sortWithinPartitions("anchor"), sorter, SPAN_SCHEMA
    )


def _sample_frequent_hashes(texts: DataFrame, anchor_bytes: int) -> np.ndarray:
    sampled_texts = texts.filter(uniform_hash("doc") * texts.count() < _EXCERPTS)
    offset = uniform_hash("variant") * greatest(
        length("bytes") - _EXCERPT_BYTES, lit(0)
    )
    excerpts = sampled_texts.select(
        substring("bytes", offset.cast("int") + 1, _EXCERPT_BYTES)
    ).take(_EXCERPTS)
    return find_frequent_hashes(
        [excerpt for (excerpt,) in excerpts], anchor_bytes, _COMMON_COUNT
    )


def _text_bytes() -> Column:
    return or_empty("document.text").cast("binary")


def _text_and_spans_struct() -> Column:
    return struct(
        _text_bytes().alias("text"), sort_array("stretches").alias("stretches")
    )


def _iter_merged_spans(
    batch: pa.Array,
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Yield each text with its adjacent or overlapping spans merged. Input spans must be sorted."""
    for row in batch.to_pylist():
        spans: list[tuple[int, int]] = []
        for span in row["stretches"] or ():
            if spans and span["start"] <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], span["end"])
            else:
                spans.append((span["start"], span["end"]))
        yield row["text"], spans


def _segments_outside_spans(
    text: bytes, spans: Iterable[tuple[int, int]]
) -> list[bytes]:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
