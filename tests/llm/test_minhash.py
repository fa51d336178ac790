"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random

import pytest

from tallyflow.llm import minhash
from tallyflow.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyflow.llm.tiles import compare_in_tiles
from tests.comparing import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    make_documents_df,
    generate_words,
    table,
    with_conflicting_columns,
)


def _brute_force_duplicates(
    texts: list[str | None], shingle_size: int
) -> dict[int, tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in tokenized
    ]
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return {
        i: (len(shingles[i]), root, root == i)
        for i, root in reference_components(range(len(shingles)), edges).items()
    }


def _assert_matches_brute_force(
    spark, texts: list[str | None], config: MinHashConfig
) -> dict[int, tuple]:
    actual = collect_by_id(
        find_near_duplicate_groups(make_documents_df(spark, texts), config),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == _brute_force_duplicates(texts, config.shingle_words)
    return actual


def _replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        generate_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def test_duplicates_chains_long_texts_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    chain = itertools.accumulate(
        range(12),
        lambda words, _: _replace_random_words(rng, words, 3),
        initial=generate_words(rng, 200),
    )
    long_text = generate_words(rng, 30_000)
    shared_prefix_text = long_text[:20_000] + generate_words(rng, 10_000)
    texts = [
        " ".join(words)
        for words in [
            *chain,
            long_text,
            _replace_random_words(rng, long_text, 300),
            shared_prefix_text,
        ]
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "Two Words",
        "two\n words ",
        "words two",
        "ÉTÉ",
        "été",
        *[texts[0].upper()] * 40,
    ]
    rng.shuffle(texts)
    _assert_matches_brute_force(spark, texts, MinHashConfig())


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(2)
    bases = [generate_words(rng, 103) for _ in range(60)]
    # The truncated texts alternately keep 80 and 79 of the 100 shingles.
    texts = [
        " ".join(words)
        for i, base in enumerate(bases)
        for words in (base, base[: 83 - i % 2])
    ]
    actual = _assert_matches_brute_force(spark, texts, MinHashConfig(shingle_words=4))
    assert sum(not kept for *_, kept in actual.values()) == 30


@pytest.mark.parametrize("crowd", [3, 1000])
def test_large_buckets_near_threshold_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(minhash, "_FIRST_PARTNERS", 1)
    rng = random.Random(3)
    base = generate_words(rng, 150)
    variants = [_replace_random_words(rng, base, rng.randint(2, 5)) for _ in range(40)]
    texts = [
        " ".join(_replace_random_words(rng, variant, rng.randint(1, 3)))
        for variant in variants
        for _ in range(5)
    ]
    rng.shuffle(texts)
    actual = _assert_matches_brute_force(
        spark,
        texts,
        MinHashConfig(shingle_words=4, block_rows=32, max_bucket_components=crowd),
    )
    assert 10 < sum(kept for *_, kept in actual.values()) < 150


def test_shared_boilerplate_does_not_create_large_comparison_buckets(
    spark, monkeypatch
):
    rng, max_bucket_sizes = random.Random(4), []
    boilerplate = generate_words(rng, 150)
    texts = [" ".join(boilerplate + generate_words(rng, 50)) for _ in range(300)]
    texts += [f"{text} more" for text in texts[:50]]

    def spy_compare_in_tiles(members_df, *args):
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(minhash, "compare_in_tiles", spy_compare_in_tiles)
    _assert_matches_brute_force(spark, texts, MinHashConfig(max_bucket_components=10))
    assert max(max_bucket_sizes) <= 20


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (2, None),
        (None, "a b c"),
        (3, "other"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"),
        "node kept component_id text_hash",
    )
    assert collect_sorted_values(
        find_near_duplicate_groups(docs_df),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ) == [
        (None, None, None, True),
        *[(1, 1, 1, True)] * 2,
        *[(2, 1, 1, False)] * 2,
        (3, 1, 3, True),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_values(deduped_df, "doc_id", "kept") == [
        (None, "own"),
        (1, "own"),
        (1, "own"),
        (3, "own"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_default_config_derives_190_lsh_tables_from_60_minhashes():
    config = MinHashConfig()
    num_tables = config.collections * (config.collections - 1) // 2
    assert (config.collections * config.collection_size, num_tables) == (60, 190)
