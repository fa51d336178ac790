"""Tests for clause-level toxicity scoring and for learned stems on held-out rows. All insults and threats are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm import toxicity_grammar as grammar
from tallyflow.llm.toxicity import TrainingConfig, learn_insults, score_toxicity
from tests.comparing import collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    generate_text,
    table,
    with_conflicting_columns,
)

GRAMMAR = grammar.build_toxicity_grammar()
CLASSES = "insult threat target intent negation report quote pause other".split()
LABEL_SCHEMA = "doc_id long, toxic int"


def _reference_clause_weight(clause: list[str]) -> float:
    def is_preceded_by(i: int, token_class: str, max_distance: int) -> bool:
        return any(
            clause[j] == token_class and "pause" not in clause[j:i]
            for j in range(max(0, i - max_distance), i)
        )

    total = 0.0
    for i, token_class in enumerate(clause):
        is_targeted = (
            is_preceded_by(i, "target", 5) or "target" in clause[i + 1 : i + 3]
        )
        weight = {
            "insult": 2 if is_targeted else 1,
            "threat": 2 if is_targeted else 0.01,
        }.get(token_class, 0)
        weight *= 2 if token_class == "threat" and is_preceded_by(i, "intent", 3) else 1
        weight *= 0.2 if is_preceded_by(i, "negation", 3) else 1
        total += weight * (
            0.3 if "report" in clause[:i] or clause[:i].count("quote") % 2 else 1
        )
    return total


@given(st.lists(st.sampled_from(CLASSES), max_size=16))
def test_composed_grammar_weight_matches_reference_rules(clause):
    assert GRAMMAR.weigh((token_class, 1.0) for token_class in clause) == pytest.approx(
        _reference_clause_weight(clause)
    )


def test_score_depends_on_clause_context(spark):
    toxic = [
        "You are an IDIOT.",
        "I will kill you!",
        "Ich werde dich töten.",
        "Not today. You idiot.",
        "Stupid moron",
    ]
    harmless = [
        "You are not an idiot.",
        "I won’t kill you.",
        'She said "you idiot" and left.',
        "Kill the process and start again.",
        "That was a stupid mistake.",
        "You will like the idiomatic jerky.",
    ]
    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, toxic + harmless)), "score"
    )
    assert [scores[doc_id] >= 0.7 for doc_id in sorted(scores)] == [True] * len(
        toxic
    ) + [False] * len(harmless)


def test_edge_case_texts_score_zero_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(random.Random(1), 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} You idiot."]
    actual = collect_by_id(
        score_toxicity(make_documents_df(spark, texts)), "score", "n_toxic_clauses"
    )
    assert actual.pop(len(texts) - 1) == (pytest.approx(0.8, abs=0.01), 1)
    assert set(actual.values()) == {(0.0, 0)}


def test_learned_stems_generalize_to_held_out_rows_and_ignore_near_duplicates(spark):
    rng = random.Random(2)

    def make_text(is_toxic: bool) -> str:
        words = generate_text(rng, 120).split()
        for suffix in generate_words(rng, 3 * is_toxic):
            words.insert(rng.randrange(len(words)), f"grox{suffix}")
        return " ".join(words)

    labels = [int(doc_id % 5 == 0) for doc_id in range(600)]
    duplicated_text = f"{make_text(True)} quixotic"
    texts = [
        *map(make_text, labels),
        *(f"{duplicated_text} {suffix}" for suffix in generate_words(rng, 300)),
    ]
    docs_df = make_documents_df(spark, texts)
    train_labels_df = table(
        spark, list(enumerate(labels + [1] * 300))[200:], LABEL_SCHEMA
    )

    learned_stems = learn_insults(
        docs_df, train_labels_df, TrainingConfig(max_rows_per_label=250)
    )
    assert list(learned_stems) == ["grox"]
    scores = collect_by_id(score_toxicity(docs_df, learned_stems), "score")
    assert [int(scores[doc_id] >= 0.7) for doc_id in range(200)] == labels[:200]


def test_stem_seen_in_clean_text_needs_more_matches_in_longer_text(spark):
    texts = [
        f"grox {generate_text(random.Random(3), num_words)} grox"
        for num_words in (20, 20_000)
    ]
    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, texts), {"grox": 1e-5}), "score"
    )
    assert scores[0] >= 0.7 > scores[1]


def test_handles_nulls_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [(None, "you idiot"), (None, "you idiot"), (1, None), (2, "")]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "row score label words toxic"
    )
    assert (
        learn_insults(
            docs_df,
            table(spark, [(None, 1), (1, 1), (1, 0), (2, 0), (2, None)], LABEL_SCHEMA),
        )
        == {}
    )
    assert (
        collect_sorted_values(score_toxicity(docs_df), "n_toxic_clauses", "row")
        == [(0, "own")] * 2 + [(1, "own")] * 2
    )
    empty_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            empty_df, learn_insults(empty_df, table(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )
