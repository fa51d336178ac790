"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import make_df
from tests.comparing import collect_rows

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()
_FUNCTION_WORDS = "the the the of of and to a in is that for".split()

# Inputs that often break text processing: null, empty, whitespace-only, unusual whitespace and multibyte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a b c\x1cd\x85e",
    "a\x00b",
    "İ ẞ ΟΔΟΣ é",
    "\U0001f600 漢字",
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate sentences that mix synthetic words with English function words."""
    words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word
        for word in generate_words(rng, word_count)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, word_count, 12)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    column_names = StructType.fromDDL(schema).names
    return make_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    ).repartition(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add the given columns, plus one whose name requires quoting, all set to the literal "own"."""
    return df.withColumns(
        {name: lit("own") for name in [*column_names.split(), "a.b `c`"]}
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``. Multiple columns are returned as tuples."""
    rows = [
        list(row.values()) for row in collect_rows(df.select(df.columns[0], *columns))
    ]
    values_by_id = {
        key: tuple(values) if len(columns) > 1 else values[0] for key, *values in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
