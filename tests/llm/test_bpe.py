"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm import bpe
from tallyflow.llm.bpe_merges import MergeTable
from tests.comparing import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's THEY'RE we'll 12345 ... !!!!!!! aaaaaaaaa   two\n\n lines \t ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    generate_text(random.Random(1), 30_000),
    "".join(random.Random(2).choices("abcdefgh", k=20_000)),
    "-" * 10_001,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def _reference_round_trip(
    reference: tokenizers.Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def test_long_and_edge_case_texts_match_reference(spark, pair):
    tokenizer, reference = pair
    expected = {
        doc_id: _reference_round_trip(reference, text)
        for doc_id, text in enumerate(TEXTS)
    }
    docs_df = make_documents_df(spark, TEXTS)
    assert (
        collect_by_id(bpe.round_trip(docs_df, tokenizer), "ids", "decoded") == expected
    )
    assert (
        collect_by_id(
            bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer), "ids", "decoded"
        )
        == expected
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text(" \n\t'saé1.,Σ́\x1c "), min_size=1, max_size=10))
def test_arbitrary_text_matches_reference(pair, texts):
    tokenizer, reference = pair
    ids = tokenizer.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), tokenizer.decode(ids))) == [
        _reference_round_trip(reference, text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 51_000), max_size=20))
def test_decoding_arbitrary_ids_matches_reference(pair, ids):
    tokenizer, reference = pair
    assert tokenizer.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        reference.decode(ids, skip_special_tokens=False)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.randoms(use_true_random=False),
    st.lists(st.integers(0, 1), min_size=1, max_size=24),
)
def test_proposed_tokens_are_compatible_iff_correct(rng, word):
    merge_pairs: list[tuple[int, int]] = []
    for _ in range(12):
        if (
            new_pair := (
                rng.randrange(len(merge_pairs) + 2),
                rng.randrange(len(merge_pairs) + 2),
            )
        ) not in merge_pairs:
            merge_pairs.append(new_pair)
    expected = list(word)
    while candidates := [
        (merge_pairs.index(bigram), pos)
        for pos, bigram in enumerate(zip(expected, expected[1:]))
        if bigram in merge_pairs
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [rank + 2]

    merges = MergeTable(
        [(*bigram, rank + 2) for rank, bigram in enumerate(merge_pairs)],
        len(merge_pairs) + 2,
    )
    symbols = np.array(word)
    word_ids = np.zeros(len(word), dtype=np.int64)
    proposed = np.array(
        [token for token in merges.propose(symbols, word_ids) if token >= 0]
    )
    assert merges.compatible(proposed[:-1], proposed[1:]).all() == (
        proposed.tolist() == expected
    )
    assert merges.encode(symbols, word_ids)[0].tolist() == expected


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark, pair):
    tokenizer, reference = pair
    docs_df = with_conflicting_columns(
        table(spark, [(None, "hi")] * 2, "doc_id long, text string"), "row argument IDS"
    )
    assert (
        collect_sorted_values(bpe.encode(docs_df, tokenizer), "doc_id", "row", "ids")
        == [(None, "own", _reference_round_trip(reference, "hi")[0])] * 2
    )
    edge_case_ids_df = table(
        spark,
        enumerate([None, [], [None, -5, 64, 10**6]]),
        "doc_id long, ids array<long>",
    )
    assert collect_by_id(bpe.decode(edge_case_ids_df, tokenizer), "decoded") == {
        0: "",
        1: "",
        2: "a",
    }
    assert bpe.round_trip(make_documents_df(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"decoder": {"type": "WordPiece"}},
        {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
    ],
)
def test_rejects_unsupported_tokenizer_config(change):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    )
    with pytest.raises(ValueError):
        bpe.Tokenizer(config | change)
