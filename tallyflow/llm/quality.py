"""Quality filters that reject documents that are too short, too repetitive, or unlike typical prose in any language.

A single pass over the texts builds a small profile per document: summary counts, a character class histogram and a
common word histogram. A language's reference is the typical profile of its distinct documents. A document is kept
if both of its histograms are close to the same language's reference by Jensen-Shannon distance.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    map_values,
    percentile,
    posexplode,
    regexp_count,
    regexp_replace,
    rint,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.llm.columns import (
    WORD_PATTERN,
    with_columns_no_inline,
    let,
    or_empty,
    split_words,
)
from tallyflow.storage import materialize, materialize_result

# The most frequent function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "en": "the of and to a in is that for it as was with be by on not he this are or from at".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es lo como más".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se il".split(),
}
# Character classes counted by regex. The histogram also has bins for whitespace, lowercase or caseless letters, and other.
_RARE_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:!?¿¡'"()\p{Pd}\p{Pi}\p{Pf}]""",
)
_LETTERS_AND_SPACE = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_SYMBOL = r"[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    """Documents with fewer words fail without a histogram comparison."""
    max_repeat_percent: int = 50
    """Maximum percentage of a document's words that may be covered by repeated trigrams."""
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    min_reference_docs: int = 10
    """Minimum number of distinct documents passing the length and repetition rules to fit a language's reference."""
    common_words: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: COMMON_WORDS
    )

    @property
    def vocabulary(self) -> list[str]:
        return sorted({word for words in self.common_words.values() for word in words})


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions of character classes and common words for one language."""

    classes: Sequence[float]
    common: Sequence[float]


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Mapping[str, LanguageReference] | None = None,
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs``, which must have ``doc_id``, ``text`` and ``lang`` columns.

    In addition to ``doc_id``, ``lang`` and ``text_hash``, the output contains:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``);
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by trigrams that occur more than once;
    - ``base_failed``: whether the document is too short or too repetitive;
    - ``nearest_lang``, with the ``class_distance`` and ``word_distance`` to its reference, from 0 to 1;
    - ``kept``: whether the document passes the filter.

    By default, ``references`` are fitted on ``docs``. A document with a null ``lang`` is compared with all references.
    If its ``lang`` has no reference, or there are no references at all, it gets null distances and is kept unless
    ``base_failed``. Null text is treated as empty and therefore fails. Texts are never truncated. Duplicate rows each
    produce an output row, ids may be null, and other columns are ignored.
    """
    profiles = materialize(_profile_documents(docs, rules))
    references = (
        _fit_references_from_profiles(profiles, rules)
        if references is None
        else references
    )
    is_comparable = ~col("base_failed") & (
        col("lang").isNull() | col("lang").isin(list(references))
    )
    scored = with_columns_no_inline(
        profiles,
        nearest=when(is_comparable, _nearest_reference_distances(references, rules)),
    )
    is_kept = ~col("base_failed") & coalesce(col("nearest.excess") <= 1, lit(True))
    distance_columns = [
        "nearest.nearest_lang",
        "nearest.class_distance",
        "nearest.word_distance",
    ]
    return scored.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        *distance_columns,
        "lang",
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Mapping[str, LanguageReference] | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as kept, with all input columns."""

    def find_rejected_keys() -> DataFrame:
        doc_key = struct("doc_id", "lang", "text_hash").alias("identity")
        return (
            evaluate_quality(docs, rules, references)
            .filter("NOT kept")
            .select(doc_key)
            .distinct()
        )

    # Materialize so that Spark has size statistics and shuffles the texts only if the keys are too large to broadcast.
    rejected_keys = materialize_result(docs.sparkSession, find_rejected_keys)
    join_key = struct(
        docs["doc_id"], docs["lang"], xxhash64(docs["text"]).alias("text_hash")
    )
    return docs.join(rejected_keys, join_key == rejected_keys["identity"], "left_anti")


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageReference]:
    """Fit per-language references on a corpus, for evaluating other corpora with the same ``rules``."""
    return _fit_references_from_profiles(_profile_documents(docs, rules), rules)


def _profile_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        "doc_id",
        "lang",
        xxhash64("text").alias("text_hash"),
        or_empty("text").alias("text"),
    )
    tokenized = with_columns_no_inline(
        texts,
        words=split_words("text"),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        rare_chars=regexp_replace("text", _LETTERS_AND_SPACE, ""),
    )
    with_counts = with_columns_no_inline(
        tokenized,
        word_chars=length(concat_ws("", "words")).cast("long"),
        n_repeat_words=let(
            _candidate_repeat_trigrams(col("words")), _count_repeated_words
        ),
        rare_counts=array(
            *[
                regexp_count("rare_chars", lit(pattern))
                for pattern in _RARE_CHAR_CLASSES
            ]
        ),
    )
    n_words = size("words").cast("long")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return with_counts.select(
        "doc_id",
        "lang",
        "text_hash",
        n_words.alias("n_words"),
        "word_chars",
        regexp_count("rare_chars", lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < rules.min_words) | too_repetitive).alias("base_failed"),
        _char_class_histogram().alias("classes"),
        _word_histogram(rules.vocabulary).alias("common"),
    )


def _candidate_repeat_trigrams(words: Column) -> Column:
    """Return trigrams whose hash occurs more than once, with their start offsets, sorted so duplicates are adjacent.

    Integers sort much faster than strings, so each trigram is first packed into a long, with its hash in the high bits
    and its start offset in the low bits.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [
            get(words, start + offset).alias(name) for offset, name in enumerate("abc")
        ]

    def find_duplicate_starts(packed: Column) -> Column:
        def has_duplicate_hash(value: Column, index: Column) -> Column:
            return shiftright(value, 32).isin(
                [shiftright(get(packed, index + offset), 32) for offset in (-1, 1)]
            )

        return transform(
            F.filter(packed, has_duplicate_hash),
            lambda value: value.bitwiseAND(2**31 - 1).cast("int"),
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    packed_trigrams = transform(
        first_words,
        lambda _, start: shiftleft(F.hash(*get_trigram(start)).cast("long"), 32)
        + start,
    )
    starts = let(sort_array(packed_trigrams), find_duplicate_starts)
    return sort_array(
        transform(
            starts, lambda start: struct(*get_trigram(start), start.alias("start"))
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def get_repeated_positions(trigram: Column, index: Column) -> Column:
        previous = get(windows, index - 1)
        is_duplicate = (
            (trigram["c"] == previous["c"])
            & (trigram["b"] == previous["b"])
            & (trigram["a"] == previous["a"])
        )
        return when(
            is_duplicate,
            array(
                *[
                    occurrence["start"] + offset
                    for occurrence in (previous, trigram)
                    for offset in range(3)
                ]
            ),
        )

    repeated_positions = flatten(
        array_compact(transform(windows, get_repeated_positions))
    )
    return size(array_distinct(repeated_positions)).cast("long")


def _char_class_histogram() -> Column:
    n_chars = length("text")
    n_rare = length("rare_chars")
    n_unclassified = n_rare - aggregate(
        "rare_counts", lit(0), lambda acc, count: acc + count
    )
    other_counts = array(
        n_chars - col("word_chars"), col("word_chars") - n_rare, n_unclassified
    ).cast("array<int>")
    return struct(
        concat("rare_counts", other_counts).alias("counts"), n_chars.alias("total")
    )


def _value_counts(ordered: Column) -> Column:
    """Return a map from each distinct value in a sorted array to its count."""
    run_end_or_null = transform(
        ordered,
        lambda value, index: when(~value.eqNullSafe(get(ordered, index + 1)), index),
    )
    run_ends = array_compact(run_end_or_null)
    return map_from_entries(
        transform(
            run_ends,
            lambda end: struct(
                ordered[end], end + 2 - array_position(ordered, ordered[end])
            ),
        )
    )


def _word_histogram(vocabulary: list[str]) -> Column:
    """Count occurrences of each vocabulary word, with a final bin for out-of-vocabulary words."""

    def to_bin_counts(word_counts: Column) -> Column:
        vocab_counts = transform(
            lit(vocabulary).cast("array<string>"),
            lambda word: coalesce(word_counts[word], lit(0)),
        )
        return array_append(
            vocab_counts,
            aggregate(
                map_values(word_counts),
                total.cast("long"),
                lambda acc, count: acc - count,
            ),
        )

    total = size("words")
    vocab_words = sort_array(F.filter("words", lambda word: word.isin(vocabulary)))
    return struct(
        let(let(vocab_words, _value_counts), to_bin_counts).alias("counts"),
        total.alias("total"),
    )


def _fit_references_from_profiles(
    profiles: DataFrame, rules: QualityRules
) -> dict[str, LanguageReference]:
    """Fit references from per-bin quartiles of deduplicated profiles, so they are robust to duplicates and outliers."""
    is_eligible = ~col("base_failed") & col("lang").isin(list(rules.common_words))
    distinct_profiles = profiles.filter(is_eligible).dropDuplicates(
        ["lang", "text_hash"]
    )
    # Rounding frequencies to thousandths keeps cardinality low, which bounds the memory used by exact percentiles.
    quartiles = percentile(rint(1000 * col("share")), [0.25, 0.5, 0.75])
    bin_stats = (
        distinct_profiles.select(
            "lang",
            posexplode(
                concat(
                    _relative_frequencies("classes"), _relative_frequencies("common")
                )
            ).alias("bin", "share"),
        )
        .groupBy("lang", "bin")
        .agg(quartiles.alias("quartiles"), F.count("*").alias("docs"))
        .filter(col("docs") >= rules.min_reference_docs)
    )
    weights_by_lang: dict[str, list[float]] = {}
    for row in sorted(bin_stats.collect()):
        weights_by_lang.setdefault(row.lang, []).append(sum(row.quartiles))
    n_word_bins = len(rules.vocabulary) + 1
    return {
        lang: LanguageReference(
            _normalize(weights[:-n_word_bins]), _normalize(weights[-n_word_bins:])
        )
        for lang, weights in weights_by_lang.items()
    }


def _normalize(weights: Sequence[float]) -> list[float]:
    total = sum(weights) or 1
    return [weight / total for weight in weights]


def _relative_frequencies(histogram: str) -> Column:
    return transform(
        f"{histogram}.counts",
        lambda count: count / greatest(f"{histogram}.total", lit(1)),
    )


def _nearest_reference_distances(
    references: Mapping[str, LanguageReference], rules: QualityRules
) -> Column:
    """Return the distances to the reference with the lowest ``excess``, the larger of its distance-to-limit ratios."""
    distances = [
        struct(
            lit(lang),
            _jensen_shannon_distance("classes", reference.classes),
            _jensen_shannon_distance("common", reference.common),
        )
        for lang, reference in references.items()
    ]

    def add_limit_ratio(candidate: Column) -> Column:
        class_distance = candidate["classes"]
        word_distance = candidate["common"]
        return struct(
            greatest(
                class_distance / rules.max_class_distance,
                word_distance / rules.max_word_distance,
            ).alias("excess"),
            candidate["lang"].alias("nearest_lang"),
            class_distance.alias("class_distance"),
            word_distance.alias("word_distance"),
        )

    candidates = array(*distances).cast(
        "array<struct<lang: string, classes: double, common: double>>"
    )
    return array_min(transform(candidates, add_limit_ratio))


def _jensen_shannon_distance(
    histogram: str, reference_probs: Sequence[float]
) -> Column:
    """Compute the base-2 Jensen-Shannon distance, corrected for small-sample bias.

    The divergence starts at 1, its value for disjoint histograms, and overlap is subtracted only for bins that are
    nonzero in both.
    """
    counts = col(f"{histogram}.counts")
    total = greatest(f"{histogram}.total", lit(1))
    nonzero_bins_sql = ", ".join(
        f"({index}, {float(prob)!r}D)"
        for index, prob in enumerate(reference_probs)
        if prob
    )
    bins = expr(
        f"CAST(array({nonzero_bins_sql}) AS ARRAY<STRUCT<bin: INT, share: DOUBLE>>)"
    )

    def update_divergence(divergence: Column, reference_bin: Column) -> Column:
        p = counts[reference_bin["bin"]] / total
        q = reference_bin["share"]
        overlap = when(
            p > 0, (p * log2(1 + q / p) + q * log2(1 + p / q)) / 2
        ).otherwise(0.0)
        # Sampling noise adds about 1 / (8 n ln 2) per bin, or q / 2 if the bin is too rare to appear in the sample.
        return divergence - overlap - least(1 / (8 * math.log(2) * total), q / 2)

    return sqrt(greatest(aggregate(bins, lit(1.0), update_divergence), lit(0.0)))
