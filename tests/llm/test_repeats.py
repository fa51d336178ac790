"""Tests for substring deduplication against a brute-force search that stores every window in a set."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm import suffix_sort
from tallyflow.llm.repeats import (
    SubstringDedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tallyflow.llm.suffix_sort import (
    RunPartitioner,
    find_frequent_hashes,
    find_tied_suffixes,
)
from tests.comparing import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)


def _brute_force_repeats(texts: list[str | None], window: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - window + 1):
            removed[start : start + window] |= data[start : start + window] in seen
            seen.add(data[start : start + window])
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        results[doc_id] = spans, np.frombuffer(data, np.uint8)[~removed].tobytes()
    return results


def _assert_matches_brute_force(
    spark, texts: list[str | None], config: SubstringDedupConfig
) -> None:
    actual = collect_by_id(
        find_duplicate_spans(make_documents_df(spark, texts), config),
        "removed_spans",
        "kept_bytes",
    )
    assert actual == _brute_force_repeats(texts, config.window)


def test_duplicates_shared_passages_long_texts_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(60)
        ),
        passage,
    ]
    texts += [long_text, long_text[30_000:70_000], f"{generate_text(rng, 40)} " * 3]
    texts += ["a" * 100, "a" * 70_000, "ab" * 51, "é" * 80]
    _assert_matches_brute_force(spark, texts, SubstringDedupConfig())


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(1, 1), (9, 3), (16, 8), (21, 24)]
)
def test_binary_alphabet_texts_match_brute_force_across_window_sizes(
    spark, window, anchor_bytes
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\x00", k=rng.randint(0, 300))) for _ in range(40)]
    _assert_matches_brute_force(
        spark, texts, SubstringDedupConfig(window, anchor_bytes, passes=2)
    )


def test_skewed_anchors_exceeding_task_limit_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_sort, "_SORTED_BYTES", 2000)
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc", k=60)) for _ in range(500)]
    _assert_matches_brute_force(
        spark,
        texts,
        SubstringDedupConfig(
            window=10, anchor_bytes=2, passes=1, max_carried_bytes=3000
        ),
    )


def test_duplicate_span_requires_full_window_within_one_document(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=300))
    texts = [text[:150], text[150:], f"<{text[:99]}>", f"({text[:100]})", text[90:210]]
    actual = collect_by_id(
        remove_duplicate_spans(make_documents_df(spark, texts)), "text"
    )
    assert actual == dict(enumerate([*texts[:3], "()", texts[4]]))


def test_span_removal_leaves_no_partial_utf8_characters(spark):
    # The characters on either side of the passage differ in only one of their two UTF-8 bytes.
    deduped_df = remove_duplicate_spans(
        make_documents_df(spark, ["é-passage-é", "xĩ-passage-èy", None]),
        SubstringDedupConfig(8, passes=1),
    )
    assert collect_by_id(deduped_df, "text") == {0: "é-passage-é", 1: "xy", 2: ""}


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (5, "first text"),
        (5, "first text"),
        (None, "first text"),
        (7, "one twin here"),
        (7, "two twin here"),
    ]
    conflicting_columns = "row doc variant document stretches kept_bytes"
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), conflicting_columns
    )
    result_df = find_duplicate_spans(docs_df, SubstringDedupConfig(window=8, passes=1))
    assert result_df.columns == [
        *docs_df.drop("kept_bytes").columns,
        "removed_spans",
        "kept_bytes",
    ]
    actual = collect_sorted_values(result_df, "doc_id", "variant", "kept_bytes")
    assert actual[:3] == [
        (None, "own", b""),
        (5, "own", b"first text"),
        (5, "own", b"first text"),
    ]
    assert sorted(len(kept_bytes) for *_, kept_bytes in actual[3:]) == [3, 13]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []


@given(st.text("ab", max_size=80), st.integers(1, 20))
def test_radix_sort_returns_tied_suffix_groups_in_order(text, depth):
    data = text.encode()
    starts = np.arange(max(0, len(data) - depth + 1))
    suffixes, is_group_start = find_tied_suffixes(data, starts, starts == 0, depth)

    def get_prefix(start):
        return data[start : start + depth]

    groups = [
        list(group)
        for _, group in itertools.groupby(
            sorted(starts, key=get_prefix), key=get_prefix
        )
    ]
    assert [
        list(group) for group in np.split(suffixes, np.flatnonzero(is_group_start))[1:]
    ] == [g for g in groups if len(g) > 1]


def test_frequent_hashes_prevent_anchor_skew_from_boilerplate():
    rng = random.Random(4)
    boilerplate = generate_text(rng, 14)
    texts = [
        f"{generate_text(rng, 30)}{boilerplate}{generate_text(rng, 30)}".encode()
        for _ in range(300)
    ]
    batch = pa.record_batch(
        {"doc": range(300), "variant": [0] * 300, "start": [0] * 300, "bytes": texts}
    )

    def get_max_anchor_count(partitioner: RunPartitioner) -> int:
        anchors, *_ = next(partitioner([batch]))
        return np.unique(anchors, return_counts=True)[1].max()

    assert get_max_anchor_count(RunPartitioner(100, 24)) > 200
    assert (
        get_max_anchor_count(
            RunPartitioner(100, 24, find_frequent_hashes(texts, 24, min_count=16))
        )
        < 20
    )
