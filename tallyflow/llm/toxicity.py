"""Score text toxicity by matching clauses against a weighted grammar of insults and threats.

A lexicon maps each word to a class, and the grammar from ``build_toxicity_grammar`` weights the clause: a targeted cue
counts more, a negated or reported one less. Additional insults can be learned from labelled documents.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    get,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyflow.llm import toxicity_grammar as grammar
from tallyflow.llm.batches import with_computed_columns
from tallyflow.llm.columns import with_columns_no_inline, or_empty
from tallyflow.storage import materialize, temporary_tables

# Lexicon for each word class, with one line each for English, German, French and Spanish.
WORD_CLASSES = {
    grammar.INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid
        arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    grammar.THREAT: """
        kill murder shoot stab strangle
        erschießen töte töten umbringen
        étrangler tue tuer
        apuñalar matar mataré mato""",
    grammar.TARGET: """
        you you're your yourself
        dich dir euch
        te toi tu vous
        eres tú usted""",
    grammar.INTENT: """
        going gonna i'll we'll will
        werde werden
        allons vais
        vamos voy""",
    grammar.NEGATION: """
        aren't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie
        jamais pas
        jamás nunca""",
    grammar.REPORT: """
        called claimed said says shouted told wrote
        nannte sagte schrieb
        dit écrit
        dijo escribió llamó""",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.PAUSE: ", :",
}

_CLAUSE_PATTERN = re.compile(r'[^.!?;\n]+(?:[.!?;]+["”»]?)?')
_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:'(?:t|re|ll)\b)?|["“”„«»,:]""")
# End-of-word marker for stems that are whole words.
_WORD_END = "$"
_STEM_LENGTHS = range(4, 25)
# Converts a weight to a score: one untargeted insult scores 0.55, while two, or a targeted one, score 0.8.
_SCORE_RATE = 0.8
# A learned stem gets half weight at the text length where one in this many clean texts would contain it by chance.
_CHANCE_ODDS = 40


@dataclass(frozen=True)
class TrainingConfig:
    max_rows_per_label: int = 5000
    """Maximum number of training documents per label (toxic or clean), sampled by a hash of their ids."""
    max_stems: int = 2000
    min_lift: float = 12.0
    """Minimum ratio of a stem's frequency in toxic text to its frequency in clean text."""
    min_evidence: float = 16.0
    """Minimum log-likelihood ratio against the hypothesis that a stem is equally frequent in both."""


def score_toxicity(
    docs: DataFrame, learned_stems: Mapping[str, float] | None = None
) -> DataFrame:
    """Add each ``text``'s ``score`` from 0 to 1 and ``n_toxic_clauses``, its count of clauses with an insult or threat.

    ``learned_stems`` is the output of ``learn_insults``. The score depends only on the text, which is never truncated.
    Null or empty text scores 0. Duplicate rows are each scored, and existing columns with the output names are
    replaced. No shuffle is required.
    """
    return with_computed_columns(
        docs,
        or_empty("text"),
        _ToxicityScorer(learned_stems or {}),
        "score double, n_toxic_clauses long",
    )


def learn_insults(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> dict[str, float]:
    """Return the word stems that indicate toxic documents, mapped to their per-character frequency in clean text.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and texts are ignored, and a document with
    conflicting labels is treated as toxic. The result is empty unless both classes have examples. A stem that ends in
    ``$`` is a whole word.
    """
    with temporary_tables():
        sample = materialize(
            _sample_training_docs(docs, labels, config.max_rows_per_label)
        )
        word_counts = materialize(_count_word_contexts(sample))
        toxic_total, clean_total, clean_chars = word_counts.agg(
            F.sum("toxic"), F.sum("clean"), F.sum(col("clean") * F.length("word"))
        ).first()
        if not (toxic_total and clean_total):
            return {}
        candidates = _rank_discriminative_stems(
            word_counts, toxic_total / (toxic_total + clean_total), config
        ).collect()

    selected_stems: dict[str, float] = {}
    for stem, clean_count in candidates:
        if not any(
            stem.startswith(other) or other.startswith(stem) for other in selected_stems
        ):
            selected_stems[stem] = clean_count / clean_chars
    return selected_stems


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, rows_per_label: int
) -> DataFrame:
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    toxic_df, clean_df = (
        doc_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(rows_per_label)
        for label in (1, 0)
    )
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(toxic_df.union(clean_df)), "doc_id")
    )


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``word`` in ``toxic`` and ``clean`` documents.

    Duplicates would make every rare word in one toxic text look like an insult. Repeated passages therefore count once,
    and documents are deduplicated by their minimum context hash (MinHash), which near-duplicates tend to share.
    """
    tokenized_df = with_columns_no_inline(
        sample, words=regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    )

    def add_context(word: Column, index: Column) -> Column:
        context = xxhash64(get("words", index - 1), word, get("words", index + 1))
        return struct(
            context.alias("context"), concat(word, lit(_WORD_END)).alias("word")
        )

    contexts = transform("words", add_context)
    canonical_ids = tokenized_df.groupBy("label", array_min(contexts)["context"]).agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated_df = tokenized_df.join(broadcast(canonical_ids), "doc_id", "left_semi")
    counts = [
        count_if(col("label") == label).alias(name)
        for name, label in (("toxic", 1), ("clean", 0))
    ]
    return (
        deduplicated_df.select("label", inline(contexts))
        .distinct()
        .groupBy("word")
        .agg(*counts)
    )


def _rank_discriminative_stems(
    word_counts: DataFrame, toxic_prior: float, config: TrainingConfig
) -> DataFrame:
    """Return the top stems by log-likelihood ratio with their ``clean`` counts, breaking ties by longest stem."""
    stems = array_distinct(
        array(*[substring("word", 1, length) for length in _STEM_LENGTHS])
    )
    stem_counts = (
        word_counts.select(explode(stems).alias("stem"), "toxic", "clean")
        .groupBy("stem")
        .sum("toxic", "clean")
    )
    toxic_count = col("sum(toxic)")
    clean_count = col("sum(clean)")

    def llr_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0,
            observed * log(observed / ((toxic_count + clean_count) * prior)),
        ).otherwise(0.0)

    lift = (toxic_count / toxic_prior) / ((clean_count + 1) / (1 - toxic_prior))
    llr = llr_term(toxic_count, toxic_prior) + llr_term(clean_count, 1 - toxic_prior)
    candidates = stem_counts.filter(
        (lift >= config.min_lift) & (llr >= config.min_evidence)
    )
    return (
        candidates.orderBy(-llr, -F.length("stem"), "stem")
        .select("stem", clean_count)
        .limit(config.max_stems)
    )


class _ToxicityScorer:
    def __init__(self, learned_stems: Mapping[str, float]):
        self._grammar = grammar.build_toxicity_grammar()
        self._classes = {
            word: word_class
            for word_class, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self._learned = dict(learned_stems)
        # Prefilter: only clauses in which this automaton finds a cue are tokenized.
        self._cue_finder = ahocorasick.Automaton()
        for cue in [
            *(
                word
                for word, word_class in self._classes.items()
                if word_class in grammar.CUES
            ),
            *learned_stems,
        ]:
            self._cue_finder.add_word(cue.removesuffix(_WORD_END), cue)
        self._cue_finder.make_automaton()

    def __call__(self, texts: pa.Array) -> list:
        weights = [
            self._clause_weights(text.lower().replace("’", "'"))
            for text in texts.to_pylist()
        ]
        return [
            [1 - math.exp(-_SCORE_RATE * sum(row)) for row in weights],
            [len(row) for row in weights],
        ]

    def _clause_weights(self, text: str) -> list[float]:
        candidates = (
            clause
            for clause in _CLAUSE_PATTERN.findall(text)
            if any(self._cue_finder.iter(clause))
        )
        tagged = (
            [self._classify(word, len(text)) for word in _TOKEN_PATTERN.findall(clause)]
            for clause in candidates
        )
        return [weight for weight in map(self._grammar.weigh, tagged) if weight]

    def _classify(self, word: str, text_length: int) -> tuple[str, float]:
        """Return a word's class and strength. Stems that also occur in clean text are down-weighted in longer texts."""
        if word in self._classes:
            return self._classes[word], 1.0
        terminated_word = word + _WORD_END
        for length in range(min(len(terminated_word), _STEM_LENGTHS[-1]), 0, -1):
            if (clean_rate := self._learned.get(terminated_word[:length])) is not None:
                return grammar.INSULT, 1 / (1 + _CHANCE_ODDS * clean_rate * text_length)
        return grammar.OTHER, 1.0
